"""Finding passages of benchmark items in documents, as a prefix-filtered join.

An item is cut into windows of ten words.  A document can only hold a window if it holds
the window's rarest word, so that word is the window's prefix in an order by rarity, and the
join key.  Where it occurs, its offset in the window says where the window would have to
start; the words there are compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved, table

WINDOW_WORDS = 10
BROADCAST_ROWS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(folded, SEPARATORS), ""),
                      F.array().cast("array<string>"))


def _parts(small: DataFrame, key: str) -> list[DataFrame]:
    """``small`` in parts of about ``BROADCAST_ROWS`` rows, each to be broadcast by itself."""
    n = -(-small.count() // BROADCAST_ROWS)
    return [F.broadcast(small.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _prefixes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(word, offset, window, item_id)``: each window under its rarest word."""
    worded = items.distinct().withColumn("words", split_words(F.col("text")))
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    windows = (worded.where(F.size("words") > 0)
               .select("item_id", "words", width.alias("width"),
                       F.explode(F.sequence(F.lit(1), F.size("words") - width + 1)).alias("at"))
               .select("item_id", F.slice("words", F.col("at"), F.col("width")).alias("window"))
               .distinct())
    windows = saved(windows, "item-windows")
    vocabulary = saved(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    words = docs.select(F.explode("words").alias("word"))
    parts = _parts(vocabulary, "word")
    if parts:
        counts = _union([words.join(part, "word") for part in parts]).groupBy("word").count()
    else:
        counts = vocabulary.withColumn("count", F.lit(0).cast("long"))
    rarest = (windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
              .join(counts, "word", "left")
              .groupBy("item_id", "window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset"))
                   .alias("first")))
    return rarest.select("first.word", "first.offset", "window", "item_id")


def item_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, item_ids)``: the words of each document that stand in a
    ten-word window of an item, and the items found.

    An item of fewer words is one window; a null or wordless text, of either side, matches
    nothing.  Rows with equal id and text give one result row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"),
                        split_words(F.col(text_col)).alias("words"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    prefixes = saved(_prefixes(texts, items), "prefixes")

    # an empty word, which no text has, heads each document and keeps those without a match
    head = prefixes.limit(0).union(docs.sparkSession.range(1).select(
        F.lit(""), F.lit(0), F.array().cast("array<string>"), F.lit(None)))
    words = texts.select("doc_id", "version", "words", F.posexplode(
        F.concat(F.array(F.lit("")), "words")).alias("place", "word"))
    start = F.col("place") - F.col("offset")
    same = (F.col("word") == "") | ((start > 0) & (
        F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window")))
    hit = F.when(F.col("word") != "", F.struct(start.alias("first"),
                                               (start + F.size("window")).alias("end")))
    # without the words themselves, since grouping holds its input rows in memory
    found = _union([words.join(F.broadcast(part.union(head)), "word").where(same)
                    .select("doc_id", "version", F.size("words").alias("n_words"), hit.alias("hit"),
                            F.when(F.col("word") != "", F.col("item_id")).alias("item_id"))
                    for part in _parts(prefixes, "word") or [prefixes.limit(0)]])
    grouped = found.groupBy("doc_id", "version").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"),
        F.collect_set("item_id").alias("item_ids"))

    def cover(acc: Column, x: Column) -> Column:
        new = F.greatest(x["end"] - F.greatest(x["first"], acc["upto"]), F.lit(0))
        return F.struct((acc["n"] + new).alias("n"), F.greatest(acc["upto"], x["end"]).alias("upto"))

    covered = F.aggregate(F.array_sort("hits"),
                          F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), cover)
    return grouped.select("doc_id", "n_words", covered["n"].cast("long").alias("n_hit"), "item_ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each they make up."""
    found = item_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
