"""Packing tokenized documents into training sequences of one length with little padding.

Whole windows are cut off the front of long documents.  What remains of each document is
shorter than a window, and only the number of remains per length matters for filling the
others: starting with the longest, a subset-sum search over a bitset finds which further
lengths come closest to a full window, and that combination is used as often as the numbers
allow.  So the search handles one small table however many documents there are.  Remains that
nothing completes are laid end to end and cut where a window ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import saved, table

CAPACITY = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
CACHE_BYTES = 200 << 20        # of words whose ids a Python worker remembers
GROUP_BYTES = 4 << 20          # of texts tokenized together
RESULT_BYTES = 16 << 20        # of token ids per returned batch
WHOLE_WINDOWS = 1 << 40        # sequence ids from here on are windows cut off one document


# ------------------------------------------------------------------------ tokenizing

class Tokens:
    """Token ids of texts as bytes, four per id, the lowest first.

    If the tokenizer drops white space, each word is encoded once and then looked up.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(definition)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        apart = self._encode([b"a", b"b"])
        self.by_word = self._encode([b" a \n\tb "]) == [b"".join(apart)]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.encoder.encode_batch_fast([t.decode("utf-8", "replace") for t in texts],
                                               add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        words = [t.split() for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        ids = self._encode(new)
        self.known.update(zip(new, ids))
        self.held += sum(map(len, new)) + sum(map(len, ids)) + 150 * len(new)
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        if self.held > CACHE_BYTES:
            self.known.clear()
            self.held = 0
        return out


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in runs of about ``GROUP_BYTES``."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _tokenize(shared, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a worker keeps the broadcast value, and so the words, for its next task
        if "tokens" not in shared.value:
            shared.value["tokens"] = Tokens(shared.value["definition"])
        tokens, end = shared.value["tokens"], np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        windows, seen = 0, np.zeros(capacity, np.int64)
        for batch in batches:
            first = 0
            for texts in _groups(batch.column(1)):
                rows = []
                for ids in tokens(texts):
                    whole, rest = divmod(len(ids) // 4 + 1, capacity)
                    rows.append((ids + end, part, windows, rest, int(seen[rest])))
                    windows += whole
                    seen[rest] += 1
                kinds = [pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), *map(pa.array, zip(*rows), kinds)],
                    ["doc_id", "ids", "part", "windows", "rest", "place"])
                first += len(rows)
    return run


# ------------------------------------------------------------------------- planning

def closest_fill(left: Mapping[int, int], room: int) -> dict[int, int]:
    """How many of which lengths add up closest to ``room`` without exceeding it.

    Bit ``s`` of ``reach`` says that some choice adds up to ``s``.  Longer pieces come first,
    and the search ends once the room can be filled.
    """
    reach, everything, steps = 1, (2 << room) - 1, []
    for length in sorted((x for x in left if x <= room and left[x]), reverse=True):
        copies, take = min(left[length], room // length), 1
        while copies and not reach >> room & 1:
            take = min(take, copies)
            steps.append((length, take, reach))
            reach |= reach << length * take & everything
            copies -= take
            take *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


@dataclass
class Plan:
    """Where the ``i``-th remain of a length starts, on one line that is cut into windows.

    Runs of remains with equal length, ordered by length and first number, repeat: ``times``
    of them lie side by side in a window, the next ones in the window after it.
    """

    length: np.ndarray
    first: np.ndarray
    times: np.ndarray
    start: np.ndarray
    capacity: int

    def places(self, length: np.ndarray, i: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.length * (1 << 48) + self.first, length * (1 << 48) + i, "right") - 1
        window, beside = np.divmod(i - self.first[at], self.times[at])
        return self.start[at] + window * self.capacity + beside * length


def plan_windows(counts: Mapping[int, int], capacity: int, max_slack: int) -> Plan:
    """Fill windows with the given numbers of remains per length."""
    left = {x: n for x, n in counts.items() if n}
    used, runs, loose, window = dict.fromkeys(left, 0), [], [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = closest_fill(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        if capacity - sum(x * k for x, k in chosen.items()) > max_slack:
            # what is left only shrinks, so nothing completes this length later either
            loose.append((longest, used[longest], left.pop(longest)))
            continue
        repeats, offset = min(left[x] // k for x, k in chosen.items()), 0
        for x, k in chosen.items():
            runs.append((x, used[x], k, window * capacity + offset))
            used[x] += repeats * k
            left[x] -= repeats * k
            offset += x * k
            if not left[x]:
                del left[x]
        window += repeats
    start = window * capacity
    for x, first, n in loose:
        runs.append((x, first, n, start))
        start += x * n
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return Plan(*columns, capacity)


def _cut(shared, capacity: int):
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = Plan(*shared.value)
        for batch in batches:
            rest = batch.column("rest").to_numpy().astype(np.int64)
            places = np.zeros(len(rest), np.int64)
            some = rest > 0
            places[some] = plan.places(rest[some], batch.column("number").to_numpy(zero_copy_only=False)[some])
            held, rows, owners = 0, [], []
            for i, (ids, part, windows) in enumerate(zip(*map(batch.column, ("ids", "part", "windows")))):
                ids = ids.as_py()
                n = len(ids) // 4
                whole = n - int(rest[i])
                base = WHOLE_WINDOWS * (part.as_py() + 1) + windows.as_py()
                pieces = [(a, a + capacity, base + a // capacity, 0) for a in range(0, whole, capacity)]
                if whole < n:
                    window, offset = divmod(int(places[i]), capacity)
                    middle = min(n, whole + capacity - offset)
                    pieces.append((whole, middle, window, offset))
                    if middle < n:
                        pieces.append((middle, n, window + 1, 0))
                for a, b, sequence, offset in pieces:
                    rows.append((a, ids[4 * a:4 * b], n, sequence, offset))
                    owners.append(i)
                held += len(ids)
                if held > RESULT_BYTES or i + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(owners)), *map(pa.array, zip(*rows), kinds)], names)
                    held, rows, owners = 0, [], []
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   max_slack: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, start, ids, doc_tokens, sequence_id, offset)``: one row per piece of a text.

    ``tokenizer`` is the path of a tokenizer definition; ``end_id`` follows every text.  ``ids``
    holds the piece's token ids as unsigned 32-bit numbers, lowest byte first; ``start`` counts
    the document's ids before it, and ``offset`` those before it in its sequence.  Pieces of a
    sequence leave no gaps.  At most ``max_slack`` ids are missing at the end of a sequence, or
    more at the end of the last one of cut remains.  Rows are packed one by one, also those with
    equal or null ids; a null text counts as empty.  Other columns are not read.
    """
    sc = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as f:
        shared = sc.broadcast({"definition": f.read()})
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = saved(rows.mapInArrow(
        _tokenize(shared, end_id, capacity),
        f"doc_id {kind}, ids binary, part int, windows long, rest int, place long"), "tokens")

    counts = saved(tokens.where("rest > 0").groupBy("part", "rest").count(), "remains")
    numbers = {r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("count").alias("n")).collect()}
    plan = plan_windows(numbers, capacity, max_slack)
    shared_plan = sc.broadcast((plan.length, plan.first, plan.times, plan.start, capacity))
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = saved(counts.select("part", "rest", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")),
                    "remains-before")
    placed = tokens.join(earlier, ["part", "rest"], "left").select(
        "doc_id", "ids", "part", "windows", "rest",
        (F.coalesce("earlier", F.lit(0)) + F.col("place")).alias("number"))
    return placed.mapInArrow(_cut(shared_plan, capacity), f"doc_id {kind}, start long, ids binary, doc_tokens long, "
                                                   "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids.

    ``tokenizer_dir`` holds the tokenizer's definition; the environment variable
    ``TOKENIZER_DIR`` names it by default.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
