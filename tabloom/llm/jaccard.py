"""Join of near-equal texts: Jaccard similarity of their word shingles, exactly.

1. **Signatures.**  A document's shingle hashes are cut into parts by value.  Documents of
   a size level that reach the threshold differ in at most ``H`` shingles, and there are
   more than ``H`` parts, so at least one part is equal in both.  The hash of a part is
   therefore a key on which every similar pair meets.  Parts of widespread shingles only
   are passed over, so that unrelated texts with a line or passage in common hardly ever
   meet.  Which shingles are widespread is estimated; it affects the work, not the result.
2. **Candidate groups** are the connected components over equal keys.
3. **Tiles.**  A group is cut into size bands and each band into blocks of a bounded number
   of shingles, so that a tile fits into memory and few texts are needed in several tiles;
   only blocks of the same or near bands meet in a tile, since sets whose sizes differ
   more cannot be similar.  In a tile, hashed bitmaps bound each overlap from above, and the
   pairs that remain are decided by intersecting the sorted shingle arrays.  Documents that
   are already connected are not compared again.
4. The links found in the tiles give the final components.

Equal shingle sets are reduced to the document with the smallest id before step 3, so the
number of copies of a text does not matter.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import saved, split_by_ids, table
from .word_hash import mix, shingle_set

BLOCK_SHINGLES = 1 << 21
LEVEL_RATIO = 1.4
SAMPLE_ROWS = 10_000
WIDESPREAD_ROWS = 3
MAX_WIDESPREAD = 1_000_000
_RARE_SEEDS = 3
_PAIR_RATE = 3.3


class SizeLevels:
    """Size levels, and into how many parts the sets of each are cut.

    ``percent``: two sets are similar when 100 * overlap >= percent * union.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.upper, self.differ, self.parts, self.least = [1], [0], [1], [1]
        while self.upper[-1] < 1 << 40:
            below = self.upper[-1]
            top = max(below + 1, int(below * LEVEL_RATIO))
            differ = 2 * top * (100 - percent) // (100 + percent)
            parts, least = differ + 1, 1
            if differ:  # spare parts, since some are of no use
                smallest = max(1.0, percent * (below + 1) / 100)
                rate = smallest / parts
                least = 2 if rate >= _PAIR_RATE and smallest >= 20 else 1
                few = math.exp(-rate) * (1 + rate * (least - 1))
                parts += 1 + math.ceil(1.5 * parts * few)
            self.upper.append(top)
            self.differ.append(differ)
            self.parts.append(parts)
            self.least.append(least)

    def of(self, size: int) -> int:
        return bisect_left(self.upper, size)

    def apart(self) -> int:
        """How many levels apart two similar sets can be."""
        most = [100 * x // self.percent for x in self.upper]
        return max(self.of(x) - level for level, x in enumerate(most) if x <= self.upper[-1])

    def keys(self, hashes: np.ndarray, widespread: np.ndarray) -> np.ndarray:
        """The part hashes under which a set meets every set similar but not equal to it.

        An equal part is of use when it holds a shingle that is not widespread and, where parts
        are large enough, a second shingle.  A set with so many useless parts that all equal ones might
        be useless is cut again with another seed.  Two similar sets that miss each other
        under one seed both have that many, so both go on to the next.  After a few seeds
        every part with a shingle is of use.
        """
        out = [np.empty(0, np.uint64)]
        size = len(hashes)
        at = np.minimum(np.searchsorted(widespread, hashes), len(widespread) - 1)
        rare = widespread[at] != hashes if len(widespread) else np.ones(size, bool)
        for level in range(self.of(size), self.of(100 * size // self.percent) + 1):
            parts, equal = self.parts[level], self.parts[level] - self.differ[level]
            seed = 0
            while self.differ[level]:  # else only equal sets are similar
                x, is_rare = hashes, rare
                if seed:
                    x = mix(hashes + np.uint64(seed))
                    order = np.argsort(x)
                    x, is_rare = x[order], rare[order]
                part = ((x >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
                where = mix((part[first] << np.uint64(16)) + np.uint64(level * 256 + seed))
                keys = mix(np.add.reduceat(mix(x), first) ^ where)
                if seed < _RARE_SEEDS:
                    held = np.diff(np.append(first, size))
                    keys = keys[(held >= self.least[level]) & (np.add.reduceat(is_rare, first, dtype=int) > 0)]
                out.append(keys)
                if parts - len(keys) < equal:
                    break
                seed += 1
        return np.concatenate(out)


def _sampled_shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle_set(text.as_py(), words).view(np.int64))], ["shingle"])
    return run


def widespread_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of shingles that several of about ``SAMPLE_ROWS`` distinct texts have."""
    share = min(1.0, SAMPLE_ROWS / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = (chosen.select("text").mapInArrow(_sampled_shingles(words), "shingle long")
             .groupBy("shingle").count().where(F.col("count") >= WIDESPREAD_ROWS)
             .orderBy(F.desc("count"), "shingle").limit(MAX_WIDESPREAD).toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _set_id(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "big",
                          signed=True)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_set_id(x) for x in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])
    return run


def _keys(words: int, percent: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SizeLevels(percent)
        seen: set[int] = set()  # a copy within this part of the input needs no keys
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = shingle_set(text.as_py(), words)
                if len(hashes) and (set_id := _set_id(hashes)) not in seen:
                    seen.add(set_id)
                    # 48 bits take less room, and the few keys equal by chance are only compared
                    keys.append((levels.keys(hashes, shared.value) >> np.uint64(16)).view(np.int64))
                    ids.append(np.full(len(keys[-1]), doc, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (ids, keys)], ["doc_id", "key"])
    return run


def linked_in_tile(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links (id, id) that connect whatever is similar within the tile."""
    if len(ids) < 2:
        return []
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    width = 1 << min(16, max(6, int(2 * sizes[-1] - 1).bit_length()))
    bits = np.zeros((len(sets), width), bool)
    for row, hashes in zip(bits, sets):
        row[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)
    lost = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    group = np.arange(len(sets))
    found = []
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
        others = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        if not len(others):
            continue
        common = np.bitwise_count(bits[i] & bits[others]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(lost[i], lost[others])
        for j in others[100 * most >= percent * (sizes[i] + sizes[others] - most)]:
            if group[j] == group[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return found


def _compare(words: int, percent: int):
    def links(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets, found = None, [], [], []
        for batch in batches:  # the rows of a tile stand together
            for key, doc, text in zip(*(batch.column(k) for k in range(3))):
                if key.as_py() != tile:
                    found += linked_in_tile(ids, sets, percent)
                    tile, ids, sets = key.as_py(), [], []
                ids.append(doc.as_py())
                sets.append(shingle_set(text.as_py(), words))
            yield links(found)
            found = []
        yield links(linked_in_tile(ids, sets, percent))
    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, tile)`` for ``members (doc_id, n_shingles, component)``."""
    levels = SizeLevels(percent)
    upper, apart = F.array(*[F.lit(x) for x in levels.upper]), levels.apart()
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    band = F.when(F.col("n") <= BLOCK_SHINGLES, 0).otherwise(
        F.size(F.filter(upper, lambda x: x < F.col("n_shingles"))))
    banded = members.join(sizes, "component").withColumn("band", band)
    blocks = (banded.groupBy("component", "band")
              .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
              .groupBy("component")
              .agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks")))
                   .alias("blocks")))
    def place(band, block):
        return F.shiftleft(band.cast("long"), 40) + block

    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")[F.col("band")])

    def tiles_with(step: int):
        other = F.col("band") + step
        n = F.coalesce(F.try_element_at("blocks", other), F.lit(0))
        each = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(
            F.array().cast("array<int>"))
        here = place(F.col("band"), F.col("mine"))
        return F.transform(each, lambda i: F.xxhash64(
            "component", F.least(here, place(other, i)), F.greatest(here, place(other, i))))

    return (banded.join(blocks, "component").withColumn("mine", mine)
            .select("doc_id", F.explode(F.concat(*map(tiles_with, range(-apart, apart + 1)))).alias("tile")))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row for each row of ``docs``.

    Two documents link when 100 * overlap >= ``percent`` * union of their sets of
    ``words``-word shingles; a component is named after its smallest id.  A text with fewer
    words is one shingle; a null or blank text has none and links with nothing.  Rows that
    share an id count as one document; a null id keeps a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))
    described = saved(texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, set_id long"),
                      "shingle-sets")
    filled = described.where("n_shingles > 0")
    first = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"),
                                         F.max("n_shingles").alias("n_shingles"))
    first = saved(first, "distinct-sets")

    widespread = docs.sparkSession.sparkContext.broadcast(widespread_shingles(texts, words))
    keyed = texts.where("doc_id IS NOT NULL").mapInArrow(_keys(words, percent, widespread),
                                                         "doc_id long, key long")
    meets = keyed.selectExpr(
        "doc_id AS b", "min(doc_id) OVER (PARTITION BY key ORDER BY doc_id) AS a")
    to_first = filled.join(first.drop("n_shingles"), "set_id").select("doc_id", "first")
    meets = (meets.where("a <> b").distinct()
             .join(to_first.toDF("a", "first_a"), "a").join(to_first.toDF("b", "first_b"), "b")
             .select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    members = (components(meets).withColumnRenamed("id", "doc_id")
               .join(first.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id"))
    tiles = saved(_tiles(saved(members, "candidates"), percent), "tiles")

    candidates, _ = split_by_ids(texts, "doc_id", tiles.select("doc_id"))
    compared = (candidates.join(tiles.hint("shuffle_hash"), "doc_id").select("tile", "doc_id", "text")
                .repartition("tile").sortWithinPartitions("tile"))
    links = compared.mapInArrow(_compare(words, percent), "a long, b long")
    groups = components(links).toDF("first", "component")
    return (described.join(first.drop("n_shingles"), "set_id", "left")
            .join(groups, "first", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "first", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(table(spark, data_dir, "documents"), words=4, percent=85)
