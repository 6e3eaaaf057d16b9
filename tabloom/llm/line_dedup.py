"""Removing passages that several documents share, as chunks of whole lines.

1. **Boundaries.**  A rolling hash runs over the hashes of the lines.  The smallest value within
   each shortest run of lines that has the minimum number of words is a boundary.  It depends
   on that run alone, so a passage has the same boundaries wherever it stands and whatever
   surrounds it, and every passage that is long enough has one.
2. **Chunks.**  Only around boundaries that several documents have are runs of lines compared:
   those that reach the minimum and are no longer than needed, by their digests.
3. **Passages.**  Equal chunks at the same distance from each other in two documents are joined
   into one passage, which goes if its bytes are equal too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved, table

PASSAGE_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _rolled(lines: Column, at: Column, words: int) -> Column:
    """The rolling hash at a line, over as many lines up to it as have ``words`` words together."""
    low = F.greatest(at - (words - 1), F.lit(0))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("hash"))

    def add(acc: Column, x: Column) -> Column:
        turned = F.shiftleft(acc["hash"], 1).bitwiseOR(F.shiftrightunsigned(acc["hash"], 63))
        return F.when(acc["words"] >= words, acc).otherwise(F.struct(
            (acc["words"] + x["words"]).alias("words"), (acc["n"] + 1).alias("n"),
            turned.bitwiseXOR(x["hash"]).alias("hash")))

    return F.aggregate(F.reverse(F.slice(lines, low + 1, at - low + 1)), start, add)


def _chunks(texts: DataFrame, passage_words: int) -> DataFrame:
    """``(doc_id, version, boundary, runs)``: the runs of lines around every boundary.

    Lines without a word are passed over; those before a run's first line belong to it.
    """
    half = (passage_words + 1) // 2
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("at"), F.regexp_count(x, F.lit(WORD)).alias("words"), F.xxhash64(x).alias("hash"),
        F.sha2(x, 256).alias("digest"))), lambda x: x["words"] > 0)
    rows = texts.where("doc_id IS NOT NULL AND text <> ''").select("doc_id", "version", lines.alias("lines"))

    def shortest(rolled: Column, k: Column) -> Column:
        """The last line of the shortest run from line ``k`` on, and the boundary in it."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
        reach = F.aggregate(F.slice("lines", k + 1, passage_words), start, lambda acc, x: F.when(
            acc["words"] >= passage_words, acc).otherwise(F.struct(
                (acc["words"] + x["words"]).alias("words"), (acc["n"] + 1).alias("n"))))

        def found(run: Column) -> Column:
            inside = F.filter(F.slice(rolled, k + 1, run["n"]),
                              lambda x, i: (x["words"] >= half) & (x["n"] <= i + 1))
            return F.when(run["words"] >= passage_words, F.struct(
                (k + run["n"] - 1).alias("last"),
                F.array_min(F.transform(inside, lambda x: x["hash"])).alias("boundary")))
        return _with(reach, found)

    hashes = F.transform("lines", lambda _, k: _rolled(F.col("lines"), k, half))
    rows = rows.select("doc_id", "version", "lines", _with(hashes, lambda rolled: F.transform(
        "lines", lambda _, k: shortest(rolled, k))).alias("runs"))

    def run(k: Column, last: Column) -> Column:
        inside = F.transform(F.slice("lines", k + 1, last - k + 1), lambda x: x["digest"])
        return F.struct(
            k.alias("k"), last.alias("end"),
            F.coalesce(F.get("lines", k - 1)["at"] + 1, F.lit(0)).alias("first"),
            F.get("lines", last)["at"].alias("last"),
            F.unhex(F.substring(F.sha2(F.array_join(inside, ""), 256), 1, 32)).alias("digest"))

    def from_line(x: Column, k: Column) -> Column:
        """The shortest run from line ``k`` on, and those that start there as the shortest up to a line."""
        beyond = F.coalesce(F.get("runs", k + 1)["last"], F.size("lines")) - 1
        return F.when(x.isNotNull(), F.struct(x["boundary"].alias("boundary"), F.transform(
            F.sequence(x["last"], F.greatest(x["last"], beyond)), lambda last: run(k, last)).alias("runs")))

    return (rows.select("doc_id", "version", F.explode(F.transform("runs", from_line)).alias("c"))
            .where("c IS NOT NULL").select("doc_id", "version", "c.*"))


def _joined(runs: Column) -> Column:
    """Overlapping or adjacent runs as one; a later start never ends earlier."""
    first = F.filter(runs, lambda x, i: F.coalesce(F.get(runs, i - 1)["end"] + 1 < x["k"], F.lit(True)))
    last = F.filter(runs, lambda x, i: F.coalesce(F.get(runs, i + 1)["k"] > x["end"] + 1, F.lit(True)))
    return F.zip_with(first, last, lambda a, b: F.struct(
        a["first"].alias("first"), b["last"].alias("last"),
        a["kept_first"].alias("kept_first"), b["kept_last"].alias("kept_last")))


def _repeats(texts: DataFrame, passage_words: int) -> DataFrame:
    """Passages ``first`` to ``last`` that ``keeper`` seems to have too, at ``kept_first`` to ``kept_last``."""
    chunks = saved(_chunks(texts, passage_words), "chunks")
    common = (chunks.groupBy("boundary").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("boundary"))
    runs = saved(chunks.join(common, "boundary").select("doc_id", "version", F.inline("runs")), "runs")
    place = F.struct("doc_id", "version", "k", "first", "last")
    kept = (runs.groupBy("digest").agg(F.min(place).alias("kept"), F.max("doc_id").alias("high"))
            .where("kept.doc_id < high").select("digest", "kept"))
    found = runs.join(kept, "digest").where("doc_id > kept.doc_id").groupBy(
        "doc_id", "version", F.col("kept.doc_id").alias("keeper"), F.col("kept.version").alias("keeper_version"),
        (F.col("k") - F.col("kept.k")).alias("shift"))
    return found.agg(F.array_sort(F.collect_set(F.struct(
        "k", "end", "first", "last", F.col("kept.first").alias("kept_first"),
        F.col("kept.last").alias("kept_last")))).alias("runs")).select(
            "doc_id", "version", "keeper", "keeper_version", F.inline(_joined(F.col("runs"))))


def _passage(lines: Column, first: Column, last: Column) -> Column:
    """The lines with words from ``first`` to ``last``."""
    return F.array_join(F.filter(F.slice(lines, first + 1, last - first + 1), lambda x: x.rlike(WORD)), "\n")


def _with_bytes(repeats: DataFrame, texts: DataFrame) -> DataFrame:
    """``(doc_id, version, repeats)``: per document its repeats with the keeper's passage."""
    where = ["keeper", "keeper_version", "kept_first", "kept_last"]
    asked = repeats.select(where).distinct().groupBy("keeper", "keeper_version").agg(
        F.collect_list(F.struct("kept_first", "kept_last")).alias("asked"))
    passages = (texts.toDF("keeper", "keeper_version", "text")
                .join(asked.hint("shuffle_hash"), ["keeper", "keeper_version"])
                .select("keeper", "keeper_version", F.inline(_with(F.split("text", "\n"), lambda lines: F.transform(
                    "asked", lambda x: F.struct(x["kept_first"].alias("kept_first"), x["kept_last"].alias("kept_last"),
                                                _passage(lines, x["kept_first"], x["kept_last"]).alias("passage")))))))
    return repeats.join(passages, where).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set(F.struct("first", "last", "passage"))).alias("repeats"))


def drop_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with the same columns and rows, without repeated passages in the text.

    Every run of lines with ``passage_words`` words or more that a document with a smaller id
    has too is removed whole, with the blank lines in and before it; shorter runs stay.  Blank
    lines make no difference between passages.  What is left of a text keeps its lines in
    order; it may be empty.  A passage repeated within one document only stays.  Null and
    empty texts, and rows with a null id, stay as they are.  Rows with equal id and text are
    treated alike.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    repeats = _with_bytes(saved(_repeats(texts, passage_words), "repeats"), texts)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"),
                       F.xxhash64(text_col).alias("version"))
    joined = rows.join(saved(repeats, "passages").hint("shuffle_hash"), ["doc_id", "version"], "left")
    text = F.col("row")[text_col]

    def left(lines: Column) -> Column:
        same = F.filter("repeats", lambda x: _passage(lines, x["first"], x["last"]) == x["passage"])
        gone = F.flatten(F.transform(same, lambda x: F.sequence(x["first"], x["last"])))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    return joined.select(*[
        (F.when(F.col("repeats").isNull(), text).otherwise(_with(F.split(text, "\n"), left)) if c == text_col
         else F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = table(spark, data_dir, "documents")
    return drop_shared_passages(docs).select("doc_id", "text")
