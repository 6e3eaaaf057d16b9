"""Infilling, packing and whitening against brute-force versions, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabloom.llm import fill_middle, packing, whitening


@pytest.fixture(scope="module")
def texts(spark):
    """Ids and texts, with nulls, copies, marks in the text, odd line ends and long texts."""
    rng = random.Random(3)
    words = ["ba", "néti", "solu", "漢字", "RE-mo", "don't", "\U0001f600", "x1y22", "<|endoftext|>", " wide "]
    shared = "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(400))
    rows = [(0, None), (1, ""), (2, "\n"), (3, "\n\n\n"), (4, "one line"), (5, "ends\n"), (6, "a <P> b\nc\n"),
            (7, "x" * 200_000 + "\n" + "y"), (None, "no id\nat all"), (8, shared), (8, shared), (9, "new\n" + shared)]
    rows += [(10 + i, "".join(rng.choice(words) + rng.choice(" \n\t ") for _ in range(rng.choice([3, 40, 900]))))
             for i in range(150)]
    rows += [(1000 + i, "copy of a line\nand another") for i in range(60)]
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows],
                                 "doc_id long, text string, output string, n int").repartition(3)


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    head, middle, tail = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return doc_id, len(units), "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


def test_texts_are_rearranged_at_the_drawn_lines(texts):
    out = fill_middle.fill_in_middle(texts)
    want = Counter(rearranged(r["doc_id"], r["text"]) for r in texts.collect())
    assert Counter(map(tuple, out.collect())) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    back = out.select(fill_middle.original_text(out["output"], out["form"]).alias("text"))
    assert Counter(r["text"] for r in back.collect()) == Counter(r["text"] or "" for r in texts.collect())


def test_chunks_follow_the_content(monkeypatch):
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 60_000, np.uint8)
    whole = fill_middle.chunk_ends(data)
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", 7_000)
    assert fill_middle.chunk_ends(data) == whole and len(whole) > 20
    moved = fill_middle.chunk_ends(np.concatenate([data[:77], data]))
    assert [x + 77 for x in whole if x > 100] == [x for x in moved if x > 177]


def test_rates_leave_texts_plain(texts):
    assert {r["form"] for r in fill_middle.fill_in_middle(texts, rate=0).collect()} == {"plain"}
    assert {r["form"] for r in fill_middle.fill_in_middle(texts, spm_rate=100).collect()} == {"plain", "spm"}


def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


@pytest.mark.parametrize("capacity", [64, 4096])
def test_every_token_is_packed_once_without_gaps(texts, capacity):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack_documents(texts, tokenizer_path(), capacity).collect()
    want = Counter()
    for r in texts.collect():
        ids = encoder.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        want[r["doc_id"], tuple(ids)] += 1
    # pieces of equal documents are alike, so that any of them continues a document
    parts: dict = {}
    for p in pieces:
        parts.setdefault((p["doc_id"], p["doc_tokens"]), []).append(
            (p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for (doc_id, n), found in parts.items():
        copies = sum(k for (i, ids), k in want.items() if (i, len(ids)) == (doc_id, n))
        ids = next(ids for i, ids in want if (i, len(ids)) == (doc_id, n))
        covered = np.zeros(n, int)
        for start, some in found:
            assert tuple(some) == ids[start:start + len(some)] and some
            covered[start:start + len(some)] += 1
        assert (covered == copies).all()
    assert sum(len(p["ids"]) // 4 for p in pieces) == sum(len(ids) * k for (_, ids), k in want.items())
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    slack = []
    for spans in sequences.values():
        at = 0
        for offset, n in sorted(spans):
            assert offset == at
            at += n
        assert at <= capacity
        slack.append(capacity - at)
    assert sum(s > 4 for s in slack) <= 1


def test_fills_are_as_close_as_any_choice():
    rng = random.Random(11)
    for _ in range(200):
        left = {rng.randrange(1, 40): rng.randrange(1, 5) for _ in range(rng.randrange(1, 6))}
        room = rng.randrange(0, 90)
        sums = {0}
        for length, n in left.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.closest_fill(left, room)
        assert all(k <= left[x] for x, k in chosen.items())
        assert sum(x * k for x, k in chosen.items()) == max(s for s in sums if s <= room)


def test_plans_do_not_grow_with_the_numbers():
    small = packing.plan_windows({700: 3, 900: 5, 1: 9, 4000: 2}, 4096, 0)
    large = packing.plan_windows({700: 3 * 10 ** 9, 900: 5 * 10 ** 9, 1: 9 * 10 ** 9, 4000: 2 * 10 ** 9}, 4096, 0)
    assert len(large.first) < 40 and len(small.first) < 40


@pytest.fixture(scope="module")
def vectors(spark):
    """Correlated vectors, some repeated or without an id, and some that take no part."""
    rng = np.random.default_rng(2)
    spread = np.array([300.0, 300.0, 80.0, 20.0, 20.0, 5.0, 2.0, 1.0])
    turn = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    x = np.floor(rng.normal(size=(700, 8)) * spread @ turn).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(0, x[0].tolist()), (None, x[1].tolist()), (5, None), (6, []), (7, [None] * 8), (8, [1, 2]), (9, [3, 2])]
    return spark.createDataFrame([(*r, 1, "clash") for r in rows],
                                 "vec_id long, embedding array<long>, component int, n string").repartition(3)


def test_whitening_matches_a_dense_solver(vectors):
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect() if r["embedding"] and None not in r["embedding"]]
    got = whitening.whiten(vectors, components=6).collect()
    x = np.array([v for _, v in rows if len(v) == 8])
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    wide = [r for r in got if r["n"] == len(x)]
    assert len(wide) == 6 * len(x) and len(got) == len(wide) + 2  # two vectors of two numbers have one direction
    assert all(r["identity_error"] < 1e-9 for r in got)
    for i in (3, 10):
        v = next(np.array(e) for k, e in rows if k == i)
        mine = sorted((r for r in wide if r["vec_id"] == i), key=lambda r: r["component"])
        white = (v - x.mean(axis=0)) @ axes[:, :6] / np.sqrt(values[:6])
        assert np.allclose(np.abs([r["whitened"] for r in mine]), np.abs(white), atol=1e-7)
        assert np.allclose([r["explained"] for r in mine], values[:6] / values.sum())
        exact = sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0)))
        assert {r["deviation"] for r in mine} == {exact}


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 4, 1, 0, 0], [5] * 8, [1e12, 1e6, 1e6, 1, 1, 1, 1e-3, 0], [0] * 8])
def test_equal_eigenvalues_have_orthogonal_vectors(values):
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    for axes in (turn, np.eye(8)):
        matrix = axes * np.array(values, float) @ axes.T
        found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
        assert len(found) >= sum(v > 1e-11 * max(values) for v in values)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values[0], 1))


def test_empty_tables_give_empty_results(texts, vectors):
    none = texts.where("false")
    assert fill_middle.fill_in_middle(none).count() == 0
    assert packing.pack_documents(none, tokenizer_path()).count() == 0
    assert whitening.whiten(vectors.where("false")).count() == 0
