"""Operators on small rows built here, including awkward ones."""

import math

import pytest
from pyspark.sql import functions as F

from tabloom.functions.columns import argmax_first, clamp_below, parse_literal_z_timestamp
from tabloom.operators.dedupe import dedupe_first
from tabloom.operators.encoding import indicator_columns, observed_levels
from tabloom.operators.metrics import binary_logit_loss, binary_metrics, log_rmse_value
from tabloom.operators.ranking import hash_rank, key_rank
from tabloom.operators.scaling import fit_scaler, moments_frame
from tabloom.operators.splits import (contiguous_kfold, holdout_split, shuffled_kfold,
                                      stratified_quotas, stratified_split)


def test_dedupe_keeps_smallest_order_and_null_keys_match(spark):
    df = spark.createDataFrame(
        [(5, None, 1, "a"), (3, None, 1, "b"), (4, 2, None, "c"), (9, 2, None, "d"),
         (3, None, 1, "b")], "id long, k1 long, k2 long, v string")
    out = {(r["k1"], r["k2"]): (r["id"], r["v"]) for r in
           dedupe_first(df, ["k1", "k2"], "id").collect()}
    assert out == {(None, 1): (3, "b"), (2, None): (4, "c")}
    again = dedupe_first(dedupe_first(df, ["k1", "k2"], "id"), ["k1", "k2"], "id")
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, dedupe_first(df, ["k1", "k2"], "id").collect()))


def test_moments_constant_null_and_single_columns(spark):
    df = spark.createDataFrame([(1.0, None, 7.0), (1.0, None, None), (1.0, None, None)],
                               "c double, n double, s double")
    rows = {r["feature"]: r for r in moments_frame(df, ["c", "n", "s"], ddof=1).collect()}
    assert rows["c"]["sd"] == 0.0 and rows["c"]["n"] == 3
    assert rows["n"]["n"] == 0 and rows["n"]["mean"] is None
    assert rows["s"]["n"] == 1 and rows["s"]["sd"] is None
    scaler = fit_scaler(df, ["c", "n", "s"], ddof=0)
    out = scaler.transform(df).collect()
    assert all(r["c"] == 0.0 for r in out)            # sd 0 replaced by 1
    filled = scaler.transform(df, zero_sd_as_one=False, fill=0.0).collect()
    assert all(r["n"] == 0.0 for r in filled)


def test_levels_case_null_and_unseen(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), ("b",)], "c string")
    levels = observed_levels(df, "c")
    assert levels == ["A", "a", "b"]                  # code-point order
    ind = indicator_columns("c", levels, drop_first=True)
    assert list(ind) == ["c_a", "c_b"]
    unseen = spark.createDataFrame([("z",), (None,)], "c string")
    rows = unseen.select(*[v.alias(f"x{i}") for i, v in enumerate(ind.values())]).collect()
    assert all(v == 0 for r in rows for v in r)


def test_integer_levels_sort_numerically(spark):
    df = spark.createDataFrame([(10,), (2,), (2,)], "c long")
    assert observed_levels(df, "c") == [2, 10]


@pytest.mark.parametrize("text,expected", [
    ("2024-7-6T4:40:4Z", (2024, 7, 6, 4, 40, 4)),
    ("2024-02-29T23:59:59Z", (2024, 2, 29, 23, 59, 59)),
    ("2024-02-30T01:00:00Z", None), ("2024/01/15 16:20:28", None), ("", None),
    (None, None), ("2024-01-01T24:00:00Z", None), ("2024-01-01T00:00:60Z", None),
    (" 2024-01-01T00:00:00Z", None), ("24-01-01T00:00:00Z", None),
])
def test_literal_z_timestamps(spark, text, expected):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(text,)], "t string")
        got = df.select(parse_literal_z_timestamp(F.col("t")).alias("ts")).first()["ts"]
        if expected is None:
            assert got is None
        else:
            assert (got.year, got.month, got.day, got.hour, got.minute, got.second) == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_splits_exact_and_partition_independent(spark):
    df = spark.range(1, 1003).withColumn("y", (F.col("id") % 37 == 0).cast("long"))
    a = holdout_split(df, "id", 0.2, 42).toPandas()
    assert (a.split == "test").sum() == math.ceil(0.2 * 1002)
    b = holdout_split(df.repartition(7).orderBy(F.desc("id")), "id", 0.2, 42).toPandas()
    assert a.sort_values("id").split.tolist() == b.sort_values("id").split.tolist()
    split, counts, quotas = stratified_split(df, "id", "y", 0.2, 42)
    s = split.toPandas()
    for c, q in quotas.items():
        assert ((s.y == c) & (s.split == "test")).sum() == q
    assert sum(quotas.values()) == math.ceil(0.2 * 1002)


def test_quota_ties_go_to_the_smaller_label():
    assert stratified_quotas({0: 5, 1: 5}, 0.3) == {0: 2, 1: 1}
    assert stratified_quotas({0: 95, 1: 5}, 0.2) == {0: 19, 1: 1}


def test_fold_sizes_when_not_divisible(spark):
    df = spark.range(23)
    sizes = shuffled_kfold(df, "id", 5, 42).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in sizes] == [5, 5, 5, 4, 4]
    with pytest.raises(ValueError):
        shuffled_kfold(df, "id", 1, 42)
    contiguous = contiguous_kfold(df, ["id"], 5).toPandas().sort_values("id")
    assert len(contiguous) == 20 and contiguous.fold.tolist() == sorted(contiguous.fold)
    assert contiguous.id.max() == 19


def test_ranks_are_dense(spark):
    df = spark.range(0, 5000, 3)
    n = df.count()
    assert sorted(r["_rank"] for r in hash_rank(df, "id", (1,)).collect()) == list(range(n))
    for rows_per_bucket in (1 << 20, 1):  # one range, and more than a thousand
        ranked = key_rank(df, ["id"], rows_per_bucket=rows_per_bucket).orderBy("id").collect()
        assert [r["_rank"] for r in ranked] == list(range(n))


def test_metrics_without_predicted_positives_and_extreme_logits(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (0, 0)], "y long, p long")
    m = binary_metrics(df, "y", "p").first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    assert math.isclose(m["accuracy"], 2 / 3)
    z = spark.createDataFrame([(800.0, 1), (-800.0, 1), (800.0, 0)], "z double, y long")
    losses = [r[0] for r in z.select(binary_logit_loss(F.lit(0.0), F.col("z"), F.col("y"))
                                     ).collect()]
    assert losses[0] == pytest.approx(0.0) and losses[1] == pytest.approx(800.0)
    assert losses[2] == pytest.approx(800.0)


def test_log_error_floors_predictions_but_not_labels(spark):
    df = spark.createDataFrame([(0.5, 1.0), (None, 2.0), (4.0, 4.0)], "p double, y double")
    vals = [r[0] for r in df.select(log_rmse_value(F.col("p"), F.col("y"))).collect()]
    assert vals[0] == 0.0 and vals[1] is None and vals[2] == 0.0
    assert [r[0] for r in df.select(clamp_below(F.col("p"))).collect()] == [1.0, None, 4.0]


def test_argmax_first_wins_ties(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([0.0, 2.0],)], "a array<double>")
    assert [r[0] for r in df.select(argmax_first(F.col("a"))).collect()] == [0, 1]
