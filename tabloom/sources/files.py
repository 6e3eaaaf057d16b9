"""Digest checks of cached data files against an expected-SHA-1 manifest.

Files come either from a table of (path, content) rows or from a folder read with
Spark's ``binaryFile`` source; each file's SHA-1 is computed on the executor that
reads it, and only (name, digest) pairs are joined to the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table


def file_digests(files: DataFrame, path_col: str = "path",
                 content_col: str = "content") -> DataFrame:
    """(path, actual): SHA-1 of each file's whole content as 40 lower-case hex digits."""
    return files.select(F.col(path_col).alias("path"), F.sha1(F.col(content_col)).alias("actual"))


def folder_digests(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Digests of the files below ``folder``, keyed by their path relative to it."""
    base = folder.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(folder))
    rel = F.regexp_replace(F.col("path"), r"^(file:)?" + base.replace(".", r"\."), "")
    return files.select(rel.alias("path"), F.sha1("content").alias("actual"))


def verify_manifest(manifest: DataFrame, digests: DataFrame) -> DataFrame:
    """One row per manifest entry: expected, actual (null if missing) and status."""
    joined = manifest.join(digests, manifest["file_name"] == digests["path"], "left")
    status = (F.when(F.col("actual").isNull(), F.lit("missing"))
              .when(F.col("actual") == F.col("sha1"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    return joined.select("file_name", F.col("sha1").alias("expected"), "actual",
                         status.alias("status"))


def verify_cached_files(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = read_table(spark, data_dir, "file_manifest")
    return verify_manifest(manifest, file_digests(read_table(spark, data_dir, "cache_files")))


VERIFY_CACHED_FILES_SQL = """
SELECT m.file_name, m.sha1 AS expected, f.actual,
       CASE WHEN f.actual IS NULL THEN 'missing' WHEN f.actual = m.sha1 THEN 'ok'
            ELSE 'mismatch' END AS status
FROM file_manifest m
LEFT JOIN (SELECT path, sha1(content) AS actual FROM cache_files) f ON f.path = m.file_name"""
