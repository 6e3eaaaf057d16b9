"""Reading the input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

ID_SLOTS = 1 << 27


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts lineage: what follows reads the files again when an executor is lost,
    instead of repeating the steps before.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose id may stand in ``ids`` (one column), and all others.

    A bitmap over hashed ids decides, which has 16 MB however many ids there are.  Hardly any
    other ids get into the first part, so that a join with ``ids`` leaves most rows in place.
    """
    def slot(id_col: str) -> Column:
        return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(ID_SLOTS))

    bitmap = saved(ids.groupBy(F.bitmap_bucket_number(slot(ids.columns[0])).alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot(ids.columns[0]))).alias("bits")),
                   "id-bitmap")
    placed = rows.select(F.struct("*").alias("row"), F.bitmap_bucket_number(slot(id_col)).alias("bucket"),
                         F.bitmap_bit_position(slot(id_col)).alias("place"))
    byte = F.conv(F.hex(F.substring("bits", F.expr("int(place div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, F.expr("int(place % 8)")) == 1, F.lit(False))
    marked = placed.join(F.broadcast(bitmap), "bucket", "left")
    return marked.where(held).select("row.*"), marked.where(~held).select("row.*")


def held_out(doc_id: str, buckets: int, bucket: int) -> Column:
    """True for the rows that a job must not learn from, by the CRC-32 of their id."""
    key = F.col(doc_id).cast("string").cast("binary")
    return F.coalesce(F.crc32(key) % buckets == bucket, F.lit(False))
