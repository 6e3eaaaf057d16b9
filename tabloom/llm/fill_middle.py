"""Fill-in-the-middle training texts, cut between lines.

A text's lines fall into prefix, middle and suffix by a hash of its id, and the parts are
written out of order, each behind its mark.  To find the two cuts, a rolling hash divides the
text into chunks at places that depend on the content alone, so that texts which share
passages share chunks.  What a chunk holds (its line ends and its number of characters) is
worked out once and then looked up by the chunk's bytes; adding up the line ends of the chunks
leads to the one that a cut lies in.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW_DOUBLINGS = 5          # the rolling hash covers 2**5 bytes
CHUNK_BYTES = 1024            # on average
BLOCK_BYTES = 1 << 20         # of text hashed at a time
CACHE_BYTES = 64 << 20        # of chunks remembered by a task; then it starts anew
RESULT_BYTES = 16 << 20       # of texts per returned batch

_VALUES = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end; the end of the text is the last.

    A chunk ends where the hash of the bytes up to there is a multiple of ``CHUNK_BYTES`` and
    that of the place before was not, so that long runs of one byte stay whole.
    """
    ends: list[int] = []
    before = 1 << WINDOW_DOUBLINGS
    for start in range(0, len(data), BLOCK_BYTES):
        first = max(0, start - before)
        sums = _VALUES[data[first:start + BLOCK_BYTES]]
        for k in range(WINDOW_DOUBLINGS):
            step = 1 << k
            sums[step:] += sums[:-step] << np.uint32(step)
        hit = (sums >> np.uint32(8)) % np.uint32(CHUNK_BYTES) == 0
        hit[1:] &= ~hit[:-1]
        ends += (np.flatnonzero(hit[start - first:]) + start + 1).tolist()
    if len(data) and (not ends or ends[-1] < len(data)):
        ends.append(len(data))
    return ends


def _characters(data: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


class LineCuts:
    """Finds line ends of texts by the summaries of their chunks, which it remembers."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[list[int], int]] = {}
        self.held = 0

    def _summary(self, chunk: bytes) -> tuple[list[int], int]:
        found = self.known.get(chunk)
        if found is None:
            line_ends = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1
            found = line_ends.tolist(), _characters(chunk)
            if self.held > CACHE_BYTES:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk) + 32 * len(line_ends) + 200
        return found

    def cuts(self, text: bytes, draws: tuple[int, int]) -> tuple[int, list[int], list[int]]:
        """Number of lines, and both cuts in bytes and in characters, in order.

        A cut falls after ``draw % (lines + 1)`` lines.
        """
        ends = chunk_ends(np.frombuffer(text, np.uint8))
        starts = [0, *ends[:-1]]
        parts = [self._summary(text[a:b]) for a, b in zip(starts, ends)]
        lines = list(accumulate(len(p[0]) for p in parts))
        characters = [0, *accumulate(p[1] for p in parts)]
        whole = lines[-1] if lines else 0
        n = whole + (text[-1:] not in (b"", b"\n"))
        at, chars = [], []
        for k in sorted(d % (n + 1) for d in draws):
            if k == 0:
                at.append(0)
                chars.append(0)
            elif k > whole:
                at.append(len(text))
                chars.append(characters[-1])
            else:
                c = bisect_left(lines, k)
                inside = parts[c][0][k - 1 - (lines[c - 1] if c else 0)]
                at.append(starts[c] + inside)
                chars.append(characters[c] + _characters(text[starts[c]:starts[c] + inside]))
        return n, at, chars


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    finder = LineCuts()
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    for batch in batches:
        ids = batch.column(0)
        first, held, rows = 0, 0, []
        for i, (text, one, two, form) in enumerate(zip(*(batch.column(c) for c in range(1, 5)))):
            text, form = text.as_py(), form.as_py()
            n, (a, b), (head, upto) = finder.cuts(text, (one.as_py(), two.as_py()))
            if not text or form == "plain" or p in text or s in text or m in text:
                rows.append((n, "plain", None, None, text))
            elif form == "psm":
                rows.append((n, form, head, upto - head, b"".join([p, text[:a], s, text[b:], m, text[a:b]])))
            else:
                rows.append((n, form, head, upto - head, b"".join([s, text[b:], p, text[:a], m, text[a:b]])))
            held += len(text)
            if held > RESULT_BYTES or i + 1 == len(ids):
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(rows)), *map(pa.array, zip(*rows), kinds)], names)
                first, held, rows = i + 1, 0, []


def fill_in_middle(docs: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)``: every text rearranged.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of them with the suffix
    first (form ``spm``), the others with the prefix first (``psm``); both end with the middle.
    Which texts, and where each of their ``n`` lines goes, follows from ``seed`` and the id.
    Empty texts and those that hold a mark already stay as they are: form ``plain``, with null
    lengths.  A null text counts as empty and a null id as an empty one; rows with equal id
    and text get equal results.  Other columns are not read.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    one, two, third, fourth = (F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long")
                               for k in range(4))
    form = (F.when(third % 100 >= rate, "plain").when(fourth % 100 < spm_rate, "spm")
            .otherwise("psm"))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       one.alias("one"), two.alias("two"), form.alias("form"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, "
                                       "middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
            .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))
            .otherwise(output))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's rearranged text and of the text rebuilt from it."""
    out = fill_in_middle(table(spark, data_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))
