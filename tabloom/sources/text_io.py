"""Header CSV and JSON readers/writers.

``MISSING_TOKENS`` is the set of whole-cell texts that the common CSV readers of the
Python data stack treat as missing.  Spark's CSV reader only knows one ``nullValue``, so
text columns are read as strings and the tokens are turned into nulls afterwards; only
then are columns typed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell texts read as missing values (exact case, no trimming).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)


def is_missing(col: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True for null or a missing-value token."""
    return col.isNull() | col.isin(*tokens)


def null_missing_tokens(df: DataFrame, cols: Sequence[str] | None = None,
                        tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens in string columns into nulls; other text is kept."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in (cols or string_cols) if c in string_cols]
    return df.withColumns({c: F.when(is_missing(F.col(c), tokens), F.lit(None).cast("string"))
                           .otherwise(F.col(c)) for c in targets})


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder (one part file per partition); text is written unchanged."""
    (df.write.mode(mode).option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


SPLIT_BYTES = 128 << 20


def _largest_file(spark: SparkSession, path: str) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.agg(F.max("length")).first()[0] or 0


def _read_text(spark: SparkSession, path: str, tokens: Sequence[str], breaks: bool = True,
               split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All columns as text.  If cells may hold line ``breaks``, Spark reads a file in one task;
    files of more than ``split_bytes`` are then shared among tasks by ``_split_records``."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", breaks).option("escape", '"').csv(path))
    if breaks and _largest_file(spark, path) > split_bytes:
        split = _split_records(spark, path, raw.columns)
        raw = raw if split is None else split
    return null_missing_tokens(raw, tokens=tokens)


def _numbered_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``record``, the number of the record in its file that a line belongs to,
    and ``whole``, true if the line is all of it.

    A line starts a record if the quotes before it in the file are even in number.  Every block of
    a file counts its lines for both cases, and sums over the blocks then tell which one holds.
    """
    block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("odd").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    upto = block.rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("before", before).withColumns({
        "even_starts": F.sum(1 - F.col("before")).over(upto), "odd_starts": F.sum("before").over(upto)})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odds"), F.max("even_starts").alias("even"), F.max("odd_starts").alias("odd"))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("odd"))
    blocks = blocks.withColumn("starts", starts).select(
        "file", "block", "open", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records"))

    own = F.when(F.col("open") == 0, F.col("even_starts")).otherwise(F.col("odd_starts"))
    return lines.join(blocks, ["file", "block"]).select(
        "file", "block", "line", "value", (F.col("records") + own).alias("record"),
        ((F.col("before") == F.col("open")) & (F.col("odd") == 0)).alias("whole"))


def _split_records(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame | None:
    """The records of header CSV files, whose lines several tasks read.

    The result is None if quotes don't enclose whole cells somewhere, since the number of quotes
    then doesn't tell where records start, and for folders that hold partition columns.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if text.columns != ["value"]:
        return None
    lines = _numbered_lines(text.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (F.regexp_count("value", F.lit('"')) % 2).alias("odd")))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    broken = lines.where("NOT whole").groupBy("file", "record").agg(
        F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("value"))
    records = (lines.where("whole").select("file", "record", "value").union(broken).where("record > 1")
               .select(F.regexp_replace("value", r"\r\z", "").alias("value")).where("value <> ''"))
    # every quoted stretch as one sign, which may only stand next to commas and its like
    cells = F.regexp_replace("value", '"[^"]*+"', "\x01")
    if records.where(cells.rlike('"|[^,\x01]\x01|\x01[^,\x01]')).limit(1).count():
        return None
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in names)
    return records.select(F.from_csv("value", schema, {"escape": '"', "multiLine": "true"}).alias("row")).select("row.*")


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens: Sequence[str] = MISSING_TOKENS, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read a header CSV folder or file.  Several tasks share a file of more than ``split_bytes``.

    Missing tokens become nulls, then each column is cast to its type (ANSI-safe
    ``try_cast``): the one in ``schema``, or without it the one that ``profile_text`` infers.
    """
    has_text = schema is None or any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    text = _read_text(spark, path, tokens, has_text, split_bytes)
    if schema is not None:
        return _typed(text.select(*schema.names), {f.name: f.dataType for f in schema.fields})
    return _typed(text, {r["column_name"]: r["data_type"] for r in profile_text([text]).collect()})


WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def profile_text(tables: Sequence[DataFrame]) -> DataFrame:
    """``(column_name, position, data_type, n_missing, n_distinct)`` of all columns of
    ``tables``, whose cells are text or null.

    A type holds for a column of all the tables that have it: ``bigint`` when every value is
    a whole number that fits 64 bits, ``double`` when every value is a number or there is
    none, else ``string``.  Numbers are distinct as numbers.  Positions are those of the
    first table with the column.
    """
    position: dict[str, int] = {}
    for table in tables:
        for i, name in enumerate(table.columns):
            position.setdefault(name, i)
    cells = [table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(position[c]).alias("position"),
                 F.col(f"`{c}`").alias("value")) for c in table.columns])).alias("cell"))
        .select("cell.*") for table in tables]
    key = ["column_name", "position"]
    stacked = cells[0]
    for more in cells[1:]:
        stacked = stacked.union(more)
    values = stacked.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    whole = value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull()
    kinds = values.groupBy(*key).agg(
        F.when(F.count("value") == 0, "double").when(F.bool_and(F.when(value.isNotNull(), whole)), "bigint")
        .when(F.bool_and(value.rlike(NUMBER)), "double").otherwise("string").alias("data_type"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("n_missing"))
    same = (F.when(F.col("data_type") == "bigint", value.try_cast("bigint").cast("string"))
            .when(F.col("data_type") == "double", (value.try_cast("double") + 0.0).cast("string"))
            .otherwise(value))
    # grouped before it is counted, so that a column of unique values isn't counted in one task
    distinct = (values.where(value.isNotNull()).join(kinds, key).groupBy(*key, same.alias("same"))
                .count().groupBy(*key).agg(F.count(F.lit(1)).alias("n_distinct")))
    return kinds.join(distinct, key, "left").select(
        "column_name", "position", "data_type", "n_missing",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def import_csv(spark: SparkSession, paths: dict[str, str], output: str,
               tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Write the CSV data at each of ``paths`` as a typed table ``<output>/<name>``, and return the
    profile of their columns, whose types are inferred from all of them together."""
    tables = {name: _read_text(spark, path, tokens) for name, path in paths.items()}
    profile = profile_text(list(tables.values())).persist()
    types = {r["column_name"]: r["data_type"] for r in profile.collect()}
    for name, table in tables.items():
        _typed(table, types).write.parquet(f"{output}/{name}")
    return profile


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                      multiline: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read JSON arrays of flat objects (``multiline``) or JSON Lines (``multiline=False``).

    Several tasks share an array of more than ``split_bytes`` if the schema is given.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is None:
        return reader.json(path)
    if multiline:
        if _largest_file(spark, path) > split_bytes:
            rows = _split_arrays(spark, path, spark.createDataFrame([], schema).schema)
            if rows is not None:
                return rows
    return reader.schema(schema).json(path)


def _split_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The objects of JSON arrays, read as text that is cut between objects.

    What stands between the first two objects, such as ``}, {``, serves as the line separator,
    so that Spark splits files by bytes.  If it also occurs inside a text or files differ, some
    pieces are no objects: then the result is None.
    """
    pieces = [r["value"] for r in spark.read.option("lineSep", "}").text(path).head(2)]
    between = re.match(r"\s*,\s*\{", pieces[1]) if len(pieces) > 1 else None
    if between is None:
        return None
    text = spark.read.option("lineSep", "}" + between[0]).text(path).where(r"value NOT RLIKE '^\\s*\\[\\s*\\]\\s*$'")
    inside = F.regexp_replace(F.regexp_replace("value", r"^\s*\[\s*\{", ""), r"\}\s*\]\s*$", "")
    checked = T.StructType([*schema.fields, T.StructField("_broken", T.StringType())])
    row = F.from_json(F.concat(F.lit("{"), inside, F.lit("}")), checked, {"columnNameOfCorruptRecord": "_broken"})
    rows = text.select(row.alias("row"), *[c for c in text.columns if c != "value"])
    if rows.where("row IS NULL OR row._broken IS NOT NULL").limit(1).count():
        return None
    return rows.select("row.*", *rows.columns[1:]).drop("_broken")


def import_json(spark: SparkSession, path: str, schema: T.StructType, output: str) -> DataFrame:
    """Write the objects of the JSON arrays below ``path`` as a typed table and return it."""
    read_json_records(spark, path, schema).write.parquet(output)
    return spark.read.schema(schema).parquet(output)
