"""Scanning versioned texts for secrets, each distinct text once.

Texts are addressed by their SHA-256.  A ledger holds the findings of every pair of text
and rule version scanned so far; a run scans only pairs that the ledger lacks, and findings
are then joined to every path and version that holds the text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..models.persistence import list_dirs, path_exists
from ..session import published_path
from .tables import table


@dataclass(frozen=True)
class Rule:
    """A pattern, and how long its group ``group`` (0: the match) must be."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULE_VERSION = "1"
LEDGER = ("blob_id string, rule_version string, "
          "spans array<struct<start: bigint, rank: int, kind: string, end: bigint>>")


def _blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _matches(text: Column, rank: int, rule: Rule) -> Column:
    """Every match with the text between it and the one before, in order."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.arrays_zip(found.alias("match"), F.split(text, rule.pattern, -1).alias("gap"))
    return F.when(text.rlike(rule.pattern), F.transform(pieces, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("i"), F.length(x["match"]).alias("length"),
        F.length(x["gap"]).alias("gap"),
        (F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.length)
        .alias("valid")))).otherwise(F.array())


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, path_col: str = "path",
                text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows ``(blob_id, rule_version, spans)`` for the texts that ``ledger`` lacks.

    ``spans`` is sorted by start, then by the order of the rules; positions count code
    points and ``end`` is exclusive.  A text without findings has an empty list.  Null is
    scanned as an empty text.
    """
    blobs = versions.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"),
                            _blob(text_col).alias("blob_id"))
    unseen = blobs.groupBy("blob_id").agg(F.min("path").alias("path"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rule_version") == rule_version), "blob_id",
                             "left_anti")
    same = (F.col("b.blob_id") == F.col("u.blob_id")) & F.col("b.path").eqNullSafe(F.col("u.path"))
    texts = (blobs.alias("b").join(unseen.alias("u").hint("shuffle_hash"), same, "left_semi")
             .select("blob_id", F.coalesce("text", F.lit("")).alias("text")))
    found = F.concat(*[_matches(F.col("text"), i, rule) for i, rule in enumerate(rules)])
    matches = texts.select("blob_id", F.explode_outer(found).alias("m")).select("blob_id", "m.*")
    # a text that stands twice under one path gives its matches twice
    upto = Window.partitionBy("blob_id", "rank").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(upto)
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = matches.distinct().withColumn("end", end).select(
        "blob_id", F.when(F.col("valid"), F.struct(
            (F.col("end") - F.col("length")).alias("start"), "rank",
            kinds[F.col("rank")].alias("kind"), "end")).alias("span"))
    return spans.groupBy("blob_id").agg(
        F.lit(rule_version).alias("rule_version"),
        F.array_sort(F.collect_list("span")).alias("spans"))


def update_ledger(versions: DataFrame, path: str, path_col: str = "path", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan the texts that the ledger in the folder ``path`` lacks, add them to it and return it.

    Every run adds a part of its own, which counts once it is written as a whole, so a run that
    breaks off leaves the ledger as it was.  Texts that two runs scanned at the same time stand in
    two parts and are returned once.
    """
    spark = versions.sparkSession
    parts = [f"{path}/{name}" for name in list_dirs(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    known = spark.read.schema(LEDGER).parquet(*parts) if parts else None
    added = f"{path}/part-{uuid.uuid4().hex}"
    scan_unseen(versions, known, path_col, text_col, rules, rule_version).write.parquet(added)
    ledger = spark.read.schema(LEDGER).parquet(*parts, added)
    return ledger.dropDuplicates(["blob_id", "rule_version"]) if parts else ledger


def findings(versions: DataFrame, ledger: DataFrame, keep: list[str], text_col: str = "text",
             rule_version: str = RULE_VERSION) -> DataFrame:
    """The ``keep`` columns of every path and version with the ``spans`` of its text."""
    known = ledger.where(F.col("rule_version") == rule_version).select("blob_id", "spans")
    return (versions.select(F.struct(*keep).alias("row"), _blob(text_col).alias("blob_id"))
            .join(known, "blob_id").select("row.*", "spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal tokens in every document.

    The ledger of ``data_dir`` is kept, so a later run scans only texts that are new since.
    """
    docs = table(spark, data_dir, "documents")
    ledger = update_ledger(docs, published_path(spark, "secret-ledger", data_dir), path_col="doc_id")
    found = findings(docs, ledger, ["doc_id"])
    text = F.array_join(F.transform("spans", lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(rule.kind) for rule in RULES], F.sha2(text.cast("binary"), 256).alias("base_sha256"),
                        text.alias("spans"))
