"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long with the counts of the
bytes that followed them.  The code length of a byte is taken in its longest known context;
a byte never seen there costs the context's escape (method C) and is then coded one byte
shorter.  The language whose frozen tree gives the whole text the shortest code wins.

As the trees are frozen, the code lengths of every known four-byte string are worked out
once, for all languages, and scoring is one table lookup for each byte of text.  Trees too
large for one task stay a table of strings, which is joined with the strings of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out, saved, table

ORDER = 3
MAX_STRINGS = 1_000_000
_SLOT_BITS = 22
_STEP = 1 << 20
_GROUP_BYTES = 2 << 20
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32


def has_letter(text: bytes) -> bool:
    """Whether a character is a letter in Unicode; signs for numbers such as ½ are none."""
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte, itself and the three before it as one number; and each text's start.

    Newlines stand before a text's first byte.  Texts must not be empty.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(lengths[:-1])))
    data = _FOLD[np.frombuffer(b"".join(texts), np.uint8)]
    out = data.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 10, np.uint32)
        before[back:] = data[:-back]
        for k in range(back):
            before[(starts + k)[lengths > k]] = 10
        out |= before << np.uint32(8 * back)
    return out, starts


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of a few MB, which bounds the memory for the arrays above."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


class ContextTrees:
    """Code lengths in bits for each language, from counts of four-byte strings.

    With a lower ``order``, the counts are of strings one byte longer than that.  ``below`` has
    the lower orders already; the counts then need to be whole only for the longer contexts.
    """

    def __init__(self, languages: list[str], string: np.ndarray, language: np.ndarray,
                 count: np.ndarray, order: int = ORDER, below: ContextTrees | None = None):
        self.languages = languages
        n, longest = len(languages), order
        self.known, self.bits, self.contexts, self.escape = (
            list(x) for x in ((below.known, below.bits, below.contexts, below.escape)
                              if below else ([], [], [], [])))
        for order in range(len(self.known), longest + 1):
            short = string & np.uint32((1 << (8 * (order + 1))) - 1)
            keys, at = np.unique(short, return_inverse=True)
            counts = np.zeros((len(keys), n))
            np.add.at(counts, (at, language), count)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            # the context is what stands before the last byte
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, parent, counts)
            np.add.at(kinds, parent, counts > 0)
            room = np.maximum(total + kinds, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / room), 0.0)
            shorter = (np.full((len(keys), n), 8.0) if order == 0
                       else self._lookup(order - 1, self._shorten(keys, order)))
            bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / room[parent]),
                            escape[parent] + shorter)
            self.known.append(keys)
            self.bits.append(bits)
            self.contexts.append(contexts)
            self.escape.append(escape)
        if longest < ORDER or below:
            return
        seen = np.bincount(np.searchsorted(keys, string), count)
        self.slot = np.zeros(1 << _SLOT_BITS, np.int32)
        by_use = np.argsort(seen, kind="stable")  # of strings that share a slot, the commonest
        self.slot[self._slots(keys[by_use])] = by_use
        self.top = bits.astype(np.float32)

    @staticmethod
    def _shorten(strings: np.ndarray, order: int) -> np.ndarray:
        return strings & np.uint32((1 << (8 * order)) - 1)

    @staticmethod
    def _slots(strings: np.ndarray) -> np.ndarray:
        return (strings * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)

    def _lookup(self, order: int, strings: np.ndarray) -> np.ndarray:
        if order < 0:
            return np.full((len(strings), len(self.languages)), 8.0)
        keys = self.known[order]
        at = np.minimum(np.searchsorted(keys, strings), len(keys) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(keys[at] != strings)
        if len(new):
            context, contexts = strings[new] >> np.uint32(8), self.contexts[order]
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escape = np.where((contexts[at] == context)[:, None], self.escape[order][at], 0.0)
            out[new] = escape + self._lookup(order - 1, self._shorten(strings[new], order))
        return out

    def string_bits(self, strings: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each four-byte string."""
        order = len(self.known) - 1
        return self._lookup(order, self._shorten(strings, order + 1))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        return np.concatenate([self._code_lengths(group) for group in _groups(texts)])

    def _code_lengths(self, texts: list[bytes]) -> np.ndarray:
        strings, starts = byte_strings(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for low in range(0, len(strings), _STEP):
            part = strings[low:low + _STEP]
            at = self.slot[self._slots(part)]
            bits = self.top[at]
            new = np.flatnonzero(self.known[ORDER][at] != part)
            bits[new] = self._lookup(ORDER, part[new])
            first = np.searchsorted(starts, low, "right") - 1
            last = np.searchsorted(starts, low + len(part), "left")
            edges = np.maximum(starts[first:last] - low, 0)
            out[first:last] += np.add.reduceat(bits, edges, axis=0, dtype=np.float64)
        return out


@dataclass
class StoredTrees:
    """Trees as a table ``counts (language, string, n)``, with the shortest contexts in memory."""

    languages: list[str]
    counts: DataFrame
    shorter: ContextTrees


def _count(languages: list[str]):
    index = {x: i for i, x in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)

        for batch in batches:
            by_language: dict[int, list[bytes]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(index[lang], []).append(text)
            for lang, texts in by_language.items():
                for group in _groups(texts):
                    parts = held.setdefault(lang, [])
                    parts.append(np.unique(byte_strings(group)[0], return_counts=True))
                    if len(parts) > 8:
                        held[lang] = [merged(parts)]
        for lang, parts in held.items():
            keys, counts = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), lang), pa.int32()), pa.array(keys, pa.int64()),
                 pa.array(counts, pa.int64())], ["language", "string", "n"])
    return run


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_strings: int = MAX_STRINGS) -> ContextTrees | StoredTrees | None:
    """Learn the trees from every row with a text and a language; None if there is none.

    Counts cover all rows and strings.  With more than ``max_strings`` pairs of a language and
    a four-byte string the trees stay a table, which bounds what the driver and each task hold.
    """
    known = docs.select(F.col(text_col).cast("binary").alias("text"),
                        F.col(lang_col).cast("string").alias("lang")
                        ).where("lang IS NOT NULL AND length(text) > 0")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not languages:
        return None
    counts = saved(known.mapInArrow(_count(languages), "language int, string long, n long")
                   .groupBy("language", "string").agg(F.sum("n").alias("n")), "string-counts")
    if counts.count() <= max_strings:
        return ContextTrees(languages, *_arrays(counts.orderBy("string", "language").toPandas()))
    pairs = counts.groupBy("language", F.col("string").bitwiseAND(0xFFFF).alias("string")).agg(
        F.sum("n").alias("n"))
    return StoredTrees(languages, counts, ContextTrees(languages, *_arrays(pairs.toPandas()), order=1))


def _arrays(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (counts["string"].to_numpy(np.uint32), counts["language"].to_numpy(np.int64),
            counts["n"].to_numpy(np.float64))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            rows = [i for i, t in enumerate(texts)
                    if t and has_letter(t)]
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            if rows and trees:
                bits = trees.code_lengths([texts[i] for i in rows])
                best = bits.argmin(axis=1)
                odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                for i, k, total in zip(rows, best, odds):
                    names[i], scores[i] = trees.languages[k], float(1 / total)
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])
    return run


def _text_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text and has_letter(text):
                strings, n = np.unique(byte_strings([text])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), row), pa.int64()), pa.array(strings, pa.int64()),
                     pa.array(n, pa.int64())], ["_row", "string", "times"])


def _string_bits(shared):
    def run(counts: pd.DataFrame, strings: pd.DataFrame) -> pd.DataFrame:
        trees = shared.value
        if len(counts) and len(strings):
            trees = ContextTrees(trees.languages, *_arrays(counts), below=trees)
        bits = trees.string_bits(strings["string"].to_numpy(np.uint32))
        return pd.DataFrame({"string": strings["string"], "bits": list(bits)})
    return run


def _identify_by_join(rows: DataFrame, trees: StoredTrees) -> DataFrame:
    """Like ``_score``, with the strings of the texts joined to the table of strings.

    Strings with the same two bytes in the middle have all that their contexts of two and
    three bytes need, so the code lengths are worked out for each such group alone.
    """
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "texts")
    strings = rows.select("_row", "_text").mapInArrow(_text_strings, "_row long, string long, times long")
    middle = F.shiftright("string", 8).bitwiseAND(0xFFFF)
    shorter = rows.sparkSession.sparkContext.broadcast(trees.shorter)
    bits = saved(trees.counts.groupBy(middle.alias("middle")).cogroup(
        strings.select("string").distinct().groupBy(middle.alias("middle")))
        .applyInPandas(_string_bits(shorter), "string long, bits array<double>"), "string-bits")
    sums = strings.join(bits, "string").groupBy("_row").agg(F.array(*[
        F.sum(F.col("times") * F.col("bits")[i]) for i in range(len(trees.languages))]).alias("_bits"))
    least = F.array_min("_bits")
    odds = F.aggregate("_bits", F.lit(0.0), lambda total, x: total + F.pow(
        F.lit(2.0), F.greatest(least - x, F.lit(-1000.0))))
    name = F.element_at(F.array(*map(F.lit, trees.languages)), F.array_position("_bits", least).cast("int"))
    return rows.join(sums, "_row", "left").select(
        *[c for c in rows.columns if c not in ("_row", "_text")],
        F.when(F.col("_bits").isNull(), "und").otherwise(name).alias("lang_pred"),
        F.when(F.col("_bits").isNull(), 0.0).otherwise(1 / odds).alias("score"))


def identify_languages(docs: DataFrame, trees: ContextTrees | StoredTrees | None,
                       keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred`` and ``score``.

    ``score`` is the posterior probability of the language among those learned.  A text
    that is null or has no letter is ``und`` with score 0, as is every text when nothing
    was learned.  Kept columns of these two names are replaced.
    """
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text")).drop("lang_pred", "score")
    if isinstance(trees, StoredTrees):
        return _identify_by_join(rows, trees)
    out = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)})
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(trees)), out.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    return identify_languages(docs, fit_languages(docs.where("NOT held_out")),
                              ["doc_id", "held_out"])
