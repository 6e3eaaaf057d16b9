"""Readers and writers: CSV round trips, missing tokens, JSON records, merge idempotence."""

import csv
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.plans import equipment as E
from tabloom.sources.tables import read_table
from tabloom.sources.text_io import (
    MISSING_TOKENS,
    _split_records,
    profile_text,
    read_csv,
    read_json_records,
    write_csv,
)


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_of_a_table(spark, sf_tiny):
    df = read_table(spark, sf_tiny, "house_sales")
    path = _tmp() + "/houses"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    # text cells equal to a missing token come back as null by design
    expected = df.select(*[F.when(F.col(c).isin(*MISSING_TOKENS), None).otherwise(F.col(c))
                           .alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_missing_tokens_and_odd_names(spark):
    folder = _tmp()
    # made-up rows for the test: tokens, exact-case near misses and a digit-led name
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("Id,1stFlr,Zone\n1,10,NA\n2,NA,None\n3,,na\n4,5, NA\n")
    df = read_csv(spark, folder, None).orderBy("Id").collect()
    assert [r["Zone"] for r in df] == [None, None, "na", " NA"]
    assert [r["1stFlr"] for r in df] == [10, None, None, 5]


def test_types_inferred_from_text(spark):
    # made-up cells: a number beyond 64 bits, equal numbers written differently, no value at all
    rows = [("1", "1.0", "9223372036854775808", "7", None, "1 "),
            ("+1", "1e0", "5", "x", None, "1"), ("-3", None, "5", "7", None, "1"),
            (None, "1", "5", "7", None, "1")]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_text([table, table.select("b")]).collect()}
    assert got == {"a": (0, "bigint", 1, 2), "b": (1, "double", 2, 1), "c": (2, "double", 0, 2),
                   "d": (3, "string", 0, 2), "e": (4, "double", 4, 0), "f": (5, "string", 0, 2)}


def test_csv_keeps_quotes_commas_and_line_breaks(spark):
    # made-up text that a careless reader would cut
    text = ['say "x", y', "two\nlines", " blanks ", "back\\slash", 'end"']
    df = spark.createDataFrame(list(enumerate(text)), "id long, t string")
    path = _tmp() + "/t"
    write_csv(df, path)
    back = read_csv(spark, path)
    assert back.dtypes == [("id", "bigint"), ("t", "string")]
    assert [r["t"] for r in back.orderBy("id").collect()] == text


def test_json_records(spark):
    folder = _tmp()
    rows = [{"a": 1, "b": "x"}, {"a": 2, "b": None}]
    with open(os.path.join(folder, "r.json"), "w") as fh:
        json.dump(rows, fh)
    got = read_json_records(spark, folder, schema="a long, b string").orderBy("a").collect()
    assert [(r["a"], r["b"]) for r in got] == [(1, "x"), (2, None)]


def test_merge_twice_changes_nothing(spark, sf_tiny):
    sales = read_table(spark, sf_tiny, "equip_sales")
    cutoff = F.lit(E.UPSERT_CUTOFF).cast("timestamp_ntz")
    path = _tmp() + "/target"
    E.create_bucketed_table(E.unique_sales(sales.filter(F.col("crawled_at") < cutoff)), path,
                            "sale_id")
    batch = sales.filter(F.col("crawled_at") >= cutoff)
    once = E.merge_by_key(spark, path, batch, "sale_id", "crawled_at").select(
        *E.STORED_COLUMNS).collect()
    twice = E.merge_by_key(spark, path, batch, "sale_id", "crawled_at").select(
        *E.STORED_COLUMNS).collect()
    key = lambda r: r["sale_id"]
    assert sorted(once, key=key) == sorted(twice, key=key)
    assert len(once) == sales.select("sale_id").distinct().count()


def test_folder_digests_against_a_manifest(spark):
    import hashlib

    from tabloom.sources.files import folder_digests, verify_manifest

    folder = _tmp()
    os.makedirs(os.path.join(folder, "cache"))
    # made-up file contents for the test
    payload = {"cache/a.csv": b"id,a\n1,2\n", "cache/b.csv": b"id,b\n3,4\n"}
    for name, data in payload.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    manifest = spark.createDataFrame(
        [("cache/a.csv", hashlib.sha1(payload["cache/a.csv"]).hexdigest()),
         ("cache/b.csv", "0" * 40), ("cache/gone.csv", "1" * 40)],
        "file_name string, sha1 string")
    got = {r["file_name"]: r["status"] for r in
           verify_manifest(manifest, folder_digests(spark, folder)).collect()}
    assert got == {"cache/a.csv": "ok", "cache/b.csv": "mismatch", "cache/gone.csv": "missing"}


@pytest.mark.parametrize("layout, odd_text, tasks", [
    ({}, "a } b, { c", True), ({"indent": 1}, "x", True), ({"separators": (",", ":")}, "x", True),
    ({}, "the separator }, { in a text", False)])
def test_several_tasks_read_one_json_array(spark, layout, odd_text, tasks):
    """The texts are made up: quotes, brackets, backslashes and other scripts."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ["plain", None, "", 'qu"ote', "back\\slash\\", "}]", "[{", "漢字", "two\nlines", odd_text]
    rows = [{"a": i, "b": texts[i % 10], "c": i / 4} for i in range(3000)]
    with open(f"{folder}/rows.json", "w") as fh:
        json.dump(rows, fh, **layout)
    with open(f"{folder}/none.json", "w") as fh:
        fh.write("[]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9999b")
    try:
        found = read_json_records(spark, folder, "a long, b string, c double", split_bytes=1000)
        assert (found.select(F.spark_partition_id()).distinct().count() > 5) == tasks
        assert sorted(map(tuple, found.collect())) == [(r["a"], r["b"], r["c"]) for r in rows]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("end, odd_text, tasks", [("\n", "x", True), ("\r\n", "x", True), ("\n", None, False)])
def test_several_tasks_read_one_csv_file(spark, end, odd_text, tasks):
    """The texts are made up: quotes, commas, missing cells and many line breaks in a cell."""
    folder = _tmp()
    texts = ["plain", None, 'say "x", y', "two\nlines", '"', "\n\n", "漢字,", "long\n" * 900, 'end"\n"', " b "]
    rows = [(i, texts[i % 10] if i % 10 != 7 or i % 500 == 7 else "short", str(i)) for i in range(3000)]
    with open(f"{folder}/rows.csv", "w", newline="") as fh:
        writer = csv.writer(fh, lineterminator=end)
        writer.writerows([("id", "a text", "c"), *rows])
        if odd_text is None:  # a quote inside a bare cell
            fh.write('3000,5" pipe,3000\n')
            rows.append((3000, '5" pipe', "3000"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3333b")
    schema = T.StructType().add("id", "long").add("a text", "string").add("c", "string")
    try:
        assert (_split_records(spark, folder, schema.names) is not None) == tasks
        found = read_csv(spark, folder, schema, split_bytes=1000)
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
