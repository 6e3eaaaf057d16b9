"""Mixing sources to target weights by whole documents, repeated where needed.

Every document of a source starts with the same expected number of copies, the source's
target over its size.  Pivotal rounding makes these numbers whole: two documents with
fractional copies pass words between each other, in a random direction, until one of them
has a whole number; the other goes on to the next.  The source's total stays as it is.

Rounding runs as a tree.  Documents are rounded within blocks of similar size, each block
passes on the one document that is still fractional, and these meet in new blocks until a
source has at most one left for each size class.  Those are rounded from the largest to the
smallest, each in the direction that makes up for what the ones before it gained or lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import saved, table

BLOCK_ROWS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2),
                   percent: int = 150, most_copies: int = 2) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes (source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share ``percent``
    of all words.  A source stops at ``most_copies`` times its size; what it leaves goes to
    the others by weight, until none is above.
    """
    ranked = saved(_numbered(sizes), "source-sizes")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, None
    most = F.col("source_size") * most_copies
    while True:
        full = most <= F.col("weight") * share
        taken, open_weight = ranked.agg(
            F.sum(F.when(full, most).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight or open_weight == before:
            break
        before, share = open_weight, (total * percent / 100 - taken) / open_weight
    target = F.least(most.cast("double"), F.col("weight") * F.lit(share))
    return ranked.select("source", "source_size", target.alias("target"))


def _numbered(sizes: DataFrame) -> DataFrame:
    """Add ``place``, from 0, in code point order with null last, without one big sort.

    The rows are sorted into ranges; a range's rows are numbered on from the rows before it.
    """
    ranges = saved(sizes.withColumn("last", F.col("source").isNull())
                   .repartitionByRange("last", "source")
                   .sortWithinPartitions("last", "source")
                   .withColumn("part", F.spark_partition_id())
                   .withColumn("row", F.monotonically_increasing_id()), "sources")
    counts = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("low"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "low", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("offset"))
    return ranges.join(offsets, "part").select(
        "source", "source_size", (F.col("row") - F.col("low") + F.col("offset")).alias("place"))


def _pair(seed: int):
    """One step of pivotal rounding, as an expression over two documents.

    ``acc.open`` is the document that is still fractional, ``x`` the next.  ``part`` is the
    fraction of a copy that is undecided and ``copies`` the whole copies decided so far.
    """
    def step(acc: Column, x: Column) -> Column:
        a, b = acc["open"], x
        a_words, b_words = a["part"] * a["size"], b["part"] * b["size"]
        a_room, b_room = a["size"] - a_words, b["size"] - b_words
        up, down = F.least(a_room, b_words), F.least(a_words, b_room)  # words that a can gain, lose
        draw = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        gains = draw * (up + down) < down
        moved = F.when(gains, up).otherwise(-down)
        a_whole = F.when(gains, a_room <= b_words).otherwise(a_words <= b_room)

        def became(doc: Column, words: Column, whole: Column) -> Column:
            part = F.when(whole, F.round(words / doc["size"])).otherwise(words / doc["size"])
            return F.struct(*[doc[c].alias(c) for c in ("doc_id", "size", "copies")],
                            part.alias("part"))

        a_now = became(a, a_words + moved, a_whole)
        b_now = became(b, b_words - moved, ~a_whole)
        return F.struct(F.when(a_whole, b_now).otherwise(a_now).alias("open"),
                        F.concat(acc["done"], F.array(F.when(a_whole, a_now).otherwise(b_now)))
                        .alias("done"))
    return step


_DOC = "struct<doc_id:bigint,size:bigint,copies:bigint,part:double>"


def _round_blocks(docs: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Round each block: ``done`` documents and the ``open`` one."""
    rows = F.array_sort(F.collect_list(F.struct("doc_id", "size", "copies", "part")))
    grouped = docs.groupBy(*by, "block").agg(rows.alias("rows"))
    start = F.struct(F.col("rows")[0].alias("open"), F.array().cast(f"array<{_DOC}>").alias("done"))
    return grouped.select(*by, F.aggregate(
        F.slice("rows", 2, F.size("rows")), start, _pair(seed)).alias("rounded"))


def _settle(acc: Column, x: Column) -> Column:
    """Round one of a source's last documents against the words gained so far."""
    gain, loss = (1 - x["part"]) * x["size"], x["part"] * x["size"]
    up = F.abs(acc["gained"] + gain) < F.abs(acc["gained"] - loss)
    doc = F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"),
                   x["copies"].alias("copies"), F.when(up, 1.0).otherwise(0.0).alias("part"))
    return F.struct((acc["gained"] + F.when(up, gain).otherwise(-loss)).alias("gained"),
                    F.concat(acc["done"], F.array(doc)).alias("done"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (3, 1, 2),
                percent: int = 150, most_copies: int = 2, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken, copies)`` for every row.

    ``size`` is the number of words of the text, 0 if it is null.  ``taken`` is ``copies``
    times ``size``, with at most ``most_copies`` copies.  Draws depend only on ids and
    ``seed``, so reruns agree.  A text without words has no copies; repeated rows are
    separate documents.
    """
    rows = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, weights, percent, most_copies), "targets")
    per_source = rows.join(targets.withColumnRenamed("source", "s"),
                           F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    keep = ["source", "source_size", "target"]
    start = (per_source.withColumn("copies", F.floor(rate)).withColumn("part", rate - F.floor(rate))
             .withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1))))))

    by = [*keep, "class"]
    whole = "size = 0 OR part = 0"
    done = [start.where(whole).select("doc_id", "size", *keep,
                                      F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
                                      .alias("copies"))]
    left = start.where(f"NOT ({whole})")
    largest = rows.groupBy("source", F.floor(F.log2(F.greatest("size", F.lit(1))))).count().agg(
        F.max("count")).first()[0] or 0

    def finished(rounded: DataFrame) -> DataFrame:
        return rounded.select(*keep, F.explode("rounded.done").alias("d")).select(
            "d.doc_id", "d.size", *keep, (F.col("d.copies") + F.col("d.part").cast("long"))
            .alias("copies"))

    level = 0
    while largest > 1:
        blocks = -(-largest // BLOCK_ROWS)
        block = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.lit(blocks))
        rounded = saved(_round_blocks(left.withColumn("block", block), by, seed + level), "rounded")
        done.append(finished(rounded))
        left = rounded.select(*by, "rounded.open.*")
        largest, level = (blocks if blocks > 1 else 1), level + 1

    last = F.reverse(F.array_sort(F.collect_list(F.struct("size", "doc_id", "copies", "part"))))
    final = left.groupBy(*keep).agg(last.alias("rows")).select(*keep, F.aggregate(
        "rows", F.struct(F.lit(0.0).alias("gained"),
                         F.array().cast(f"array<{_DOC}>").alias("done")), _settle).alias("rounded"))
    out = finished(final)
    for part in done:
        out = out.union(part)
    return out.select("doc_id", "size", "source", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mix_sources(table(spark, data_dir, "documents"))
