"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, secrets and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabloom.llm import (decontaminate, jaccard, language_id, line_dedup, mixing, quality,
                         secret_scan, topk, toxicity, warc)
from tabloom.llm.components import components
from tabloom.llm.tables import split_by_ids
from tabloom.session import published_path, work_path

WORDS = [a + b for a in "ba ne ti so lu ka re mo".split() for b in "n r s l mi to va pe".split()]
DOCS = "doc_id long, text string, source string, row string, version int"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies, copies, shared lines, and null, empty, blank and long texts."""
    rng = random.Random(7)
    texts: list[str | None] = [None, "", "  \n\t", "One", "one", "Two words", "é ß 漢字 \U0001f600"]
    for n in (5, 12, 30, 90, 300, 3000):
        base = prose(rng, n)
        texts += [" ".join(base), " ".join(base).upper()]
        for changes in (1, 1, 2, n // 40, n // 25, n // 12):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(n)] = "changed"
            texts.append("\n".join(copy))
    common = " ".join(prose(rng, 12))
    texts += [common + "\n" + " ".join(prose(rng, 15)) for _ in range(20)]
    return [(i * 3, t, [None, "a", "b", "Z"][i % 4], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*[words[i:] for i in range(min(k, len(words)))]))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, words, percent):
    sets = {r[0]: shingles(r[1], words) for r in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard.similar_groups(docs, words=words, percent=percent).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(rows)


def test_similar_sets_of_very_different_sizes_meet_in_large_groups(spark):
    words = [f"w{i}" for i in range(114)]
    texts = [(0, " ".join(words[:81]))] + [(i, " ".join([*words, f"own{i}"])) for i in range(1, 300)]
    found = jaccard.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=1, percent=70)
    assert {r.component_id for r in found.collect()} == {0}
    assert [jaccard.SizeLevels(p).apart() for p in (85, 80)] == [1, 1]


def test_they_also_meet_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 5000)
    test_similar_sets_of_very_different_sizes_meet_in_large_groups(spark)


def test_texts_of_a_large_group_go_to_few_tiles(spark):
    members = spark.range(5000).selectExpr("id AS doc_id", "300 + id % 50 AS n_shingles", "0L AS component")
    assert jaccard._tiles(members, 80).count() <= 2 * 5000


def test_rows_are_split_by_the_ids_they_may_have(spark):
    rows = spark.range(20000).selectExpr("IF(id = 7, NULL, id) AS doc_id", "id AS bucket", "id AS place")
    some, others = split_by_ids(rows, "doc_id", spark.range(0, 20000, 10).toDF("other"))
    found = {r.doc_id for r in some.collect()}
    assert found >= set(range(0, 20000, 10)) and len(found) < 2100
    assert some.columns == rows.columns and some.count() + others.count() == 20000


def test_every_similar_pair_of_sets_shares_a_key():
    rng = np.random.default_rng(1)
    levels = jaccard.SizeLevels(85)
    for size in (6, 7, 13, 14, 20, 33, 100, 400):
        for _ in range(60):
            a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
            change = int(0.15 * len(a) / 1.85)  # the most that may be replaced
            b = np.unique(np.concatenate([a[change:], rng.integers(0, 2 ** 63, change, np.uint64)]))
            both = len(np.intersect1d(a, b))
            assert 100 * both >= 85 * (len(a) + len(b) - both)
            common = np.sort(rng.choice(a, len(a) // 2, replace=False))
            if change:
                assert set(levels.keys(a, common)) & set(levels.keys(b, common))


def test_components_of_a_path_with_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (100, 90), (90, 100)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def test_mix_hits_its_targets_with_whole_copies(spark, docs, rows):
    rng = random.Random(3)
    more = [(10_000 + i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", None]), "", 1)
            for i in range(900)]
    table = spark.createDataFrame(rows + more, DOCS)
    found = mixing.mix_sources(table).collect()
    assert len(found) == len(rows) + len(more)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(table.repartition(7)).collect()))
    by_source = defaultdict(list)
    for r in found:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
        by_source[r.source].append(r)
    total = sum(r.size for r in found)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(1.5 * total)
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group)
        assert group[0].target <= 2 * group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20, "b": 295 / 3, None: 590 / 3})


def test_shared_passages_stay_once(spark):
    rng = random.Random(5)
    long_line, own = " ".join(prose(rng, 60)), [" ".join(prose(rng, 8)) for _ in range(40)]
    several = [" ".join(prose(rng, 9)) for _ in range(12)]
    texts = [(1, "\n".join([own[0], *several, own[1]])), (2, "\n".join([own[2], *several])),
             (3, "\n".join([own[3], long_line, own[4]])), (4, "\n".join([long_line, own[5]])),
             (5, None), (6, ""), (7, own[6]), (8, own[6]), (None, long_line)]
    found = {r.id: r for r in line_dedup.drop_shared_passages(
        spark.createDataFrame([(i, t, "x") for i, t in texts], "id long, body string, first string"),
        "id", "body").collect()}
    assert {i: found[i].body for i in (1, 3, 5, 6, 7, 8, None)} == {
        i: t for i, t in texts if i in (1, 3, 5, 6, 7, 8, None)}
    assert found[4].body == own[5]
    assert found[2].body == own[2] and found[2].first == "x"


def test_shared_runs_go_whole_and_short_ones_stay(spark):
    rng = random.Random(9)
    texts = []
    pool = [prose(rng, n) for n in (1, 2, 3, 8, 20, 45, 49, 50, 70) for _ in range(3)]
    lines = [" ".join(x) for x in pool]
    for i in range(60):
        text = []
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(lines))
            text += [" ".join(prose(rng, 3)), *lines[at:at + rng.randint(1, 6)]]
        texts.append((i, "\n".join(text)))
    split = [t.split("\n") for _, t in texts]
    want = {}
    for i, mine in enumerate(split):
        gone = set()
        for other in split[:i]:
            for a in range(len(mine)):
                for b in range(len(other)):
                    n = 0
                    while a + n < len(mine) and b + n < len(other) and mine[a + n] == other[b + n]:
                        n += 1
                    if len(" ".join(mine[a:a + n]).split()) >= 50:
                        gone |= set(range(a, a + n))
        want[i] = "\n".join(x for k, x in enumerate(mine) if k not in gone)
    found = line_dedup.drop_shared_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_blank_lines_go_with_the_passage_after_them(spark):
    a, b = (" ".join(prose(random.Random(i), 30)) for i in (1, 2))
    texts = [(1, f"{a}\n\n{b}"), (2, f"own\n\n{a}\n\n{b}\n\nend"), (3, "}\n}\n\nx"), (4, "}\n}\n\ny")]
    found = line_dedup.drop_shared_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(texts) | {2: "own\n\nend"}


def test_short_shared_runs_stay(spark):
    pairs = [f"# Part {i}\n}} {i}" for i in range(30)]
    texts = [(i, f"own {i}\n" + "\n".join(f"{p}\nown {i} {k}" for k, p in enumerate(pairs))) for i in (1, 2)]
    found = line_dedup.drop_shared_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(texts)


def test_item_passages_match_a_scan(spark, docs, rows):
    items = [(1, " ".join(rows[20][1].split()[3:25])), (2, "Two, words"), (3, None), (4, "..."),
             (5, rows[-1][1]), (5, rows[-1][1]), (6, "not there at all")]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = lambda t: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for doc, text, *_ in rows:
        words, hit, ids = split(text), set(), set()
        for item, passage in items:
            x = split(passage)
            k = min(10, len(x))
            for i in range(len(x) - k + 1 if k else 0):
                for at in range(len(words) - k + 1):
                    if words[at:at + k] == x[i:i + k]:
                        hit |= set(range(at, at + k))
                        ids.add(item)
        want[doc] = (len(words), len(hit), ids)
    found = decontaminate.item_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in found.collect()} == want
    empty = decontaminate.item_passages(docs, spark.createDataFrame([], "item_id int, text string"))
    assert {r.doc_id: r.n_hit for r in empty.collect()} == dict.fromkeys(want, 0)


def test_passages_are_grouped_without_the_words_of_the_texts(docs, spark):
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    plan = decontaminate.item_passages(docs, items)._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan.split("Aggregate [doc_id")[1].splitlines()[0]
    assert "max(n_words" in grouped and "size(words" not in grouped


def test_secrets_are_found_once_per_text(spark):
    key = "AKIA" + "Q7" * 8
    texts = [("a", f'é\U0001f600 Password = "abc123" token: no {key}'), ("b", "f" * 30 + " secret=short1"),
             ("c", None), ("d", "token=token: abcdefgh"), ("e", f'é\U0001f600 Password = "abc123" token: no {key}')]
    versions = spark.createDataFrame(texts, "path string, text string")
    ledger = secret_scan.scan_unseen(versions)
    assert ledger.count() == 4
    found = {r.path: [(x.kind, x.start, x.end) for x in r.spans]
             for r in secret_scan.findings(versions, ledger, ["path"]).collect()}
    first = texts[0][1]
    assert found["a"] == found["e"] == [("assign", 3, first.index("abc123") + 6),
                                        ("access", first.index(key), len(first))]
    assert found["b"] == [("hex", 0, 30), ("assign", 31, 44)] and found["c"] == found["d"] == []
    later = spark.createDataFrame([*texts, ("a", "new " + key)], "path string, text string")
    new = secret_scan.scan_unseen(later, ledger).collect()
    assert [[x.start for x in r.spans] for r in new] == [[4]]
    assert secret_scan.scan_unseen(later, ledger, rule_version="2").count() == 5


def test_later_runs_scan_only_new_texts(spark):
    """Keys, passwords and tokens are made up, whole or a character short."""
    rng = random.Random(4)
    bits = ["AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7 + "Q", "PassWord: 'abc12", "token=ab_c-1.2",
            "api_key = \"Zz+/9=", "apikey:x", "0a" * 12, "f" * 23, "secret", "==", "é", "\U0001f600", "\n",
            "' ", "AKIAAKIA" + "B" * 13, "passwd:token=secret:12345678"]
    texts = [None, "", *("".join(rng.choice(bits) + rng.choice(["", " ", "="]) for _ in range(n % 12))
                         for n in range(300))]
    patterns = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                           r"([A-Za-z0-9+/_.=-]+)", 2, 6),
                "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}

    def expected(doc_id: int, text: str | None) -> tuple:
        spans = sorted((m.start(), rank, kind, m.end())
                       for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = (sum(x[2] == kind for x in spans) for kind in patterns)
        return (doc_id, *counts, hashlib.sha256(joined.encode()).hexdigest(), joined)

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = list(enumerate(texts))
    scanned = []
    for now in (rows[:200], rows[:200], rows):
        docs = spark.createDataFrame(now, "doc_id long, text string")
        docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        found = secret_scan.document_secrets(spark, folder).collect()
        assert sorted(map(tuple, found)) == [expected(*row) for row in now]
        ledger = spark.read.option("recursiveFileLookup", True).schema(secret_scan.LEDGER)
        scanned.append(ledger.parquet(published_path(spark, "secret-ledger", folder)).count())
    assert scanned == [len({t or "" for t in texts[:200]})] * 2 + [len({t or "" for t in texts})]


def test_top_products_match_sorting(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 5), (1003, [1.0, 2.0]), (1004, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = topk.top_products(vectors, vectors.where("vec_id % 50 = 0 OR vec_id > 999"))
    want = set()
    for i, x in rows[::50]:
        best = sorted((-int(np.dot(x, y)), j) for j, y in rows if j != i)[:5]
        want |= {(i, k, j, -s) for k, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_repeated_vectors_leave_room_for_others(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 10)]
    rows += [(9, [9.0, 1.0])] * 6 + [(8, [8.0, 1.0]), (8, [9.0, -8.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    queries = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = [(r.rank, r.vec_id, r.score) for r in topk.top_products(vectors, queries).collect()]
    assert sorted(found) == [(1, 8, 9), (2, 9, 9), (3, 8, 8), (4, 7, 7), (5, 6, 6)]


@pytest.mark.parametrize("held", [1, 40, 1 << 20])
def test_lists_of_tiles_are_merged_in_tasks(monkeypatch, held):
    monkeypatch.setattr(topk, "HELD_ENTRIES", held)
    rng = np.random.default_rng(held)
    ids, rows = np.arange(90) % 80, rng.integers(-3, 4, (90, 2)).astype(float)
    rows[80:] = rows[:10]

    def pair(tile: slice) -> dict:
        return {"dims": 2, "q_dims": 2, "q_ids": ids[:7].tobytes(), "q_rows": rows[:7].tobytes(),
                "ids": ids[tile].tobytes(), "rows": rows[tile].tobytes()}

    tiles = topk.pa.RecordBatch.from_pylist([pair(slice(i, i + 9)) for i in range(0, 90, 9)])
    out = [tuple(r.values()) for batch in topk._multiply(5)([tiles]) for r in batch.to_pylist()]
    for q in range(7):
        want = sorted({(-int(rows[q] @ r), int(i)) for i, r in zip(ids, rows) if i != q})[:5]
        assert sorted({(-s, i) for query, i, s in out if query == q})[:5] == want
    assert held < 1 << 20 or len(out) == 35


def test_products_beyond_doubles_are_exact():
    big = np.array([[2.0 ** 30, 1.0], [2.0 ** 30, 3.0]])
    _, ids, scores = topk.best_of_tile(np.array([9]), big[:1], np.array([1, 2]), big, 1)
    assert (ids[0], scores[0]) == (2, 2 ** 60 + 3)


def test_archives_return_every_payload(spark):
    rng = random.Random(4)
    long = "é漢\r\n\r\nWARC/1.1\r\n" * 6000
    pages = [(1, "http://a.example/ä b\r\n", long), (2, None, long), (3, "u", None), (4, "u", ""),
             (5, "u", "x" * 999), (6, "u", "x" * 999), (7, "u", " ".join(prose(rng, 400)))]
    path = work_path(spark, "test-archives")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {int(r.page_id): r for r in warc.read_warc(spark, path).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages[1:]:
        assert bytes(found[i].payload) == (html or "").encode()
    repeat = found[1]
    assert (repeat.record_type, repeat.refers_to) == ("revisit", found[2].record_id)
    assert repeat.digest == "sha1:" + hashlib.sha1(long.encode()).hexdigest()


def test_repeated_pages_and_null_ids_are_archived_row_by_row(spark):
    rng = random.Random(11)
    texts = [" ".join(prose(rng, 3000)) for _ in range(4)]
    pages = [(1, "u", texts[0])] * 3 + [(0, "u", texts[0]), (2, "u", texts[1]), (2, "u", texts[2]),
             (None, "u", texts[3]), (None, None, texts[3]), (None, "u", "short"), (3, "u", "short"), (3, "u", "short")]
    folder = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = warc.archived_pages(spark, folder).collect()
    sha1 = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert (Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found)
            == Counter((i, len(text), sha1(text)) for i, _, text in pages))
    assert Counter(r.record_type for r in found if r.payload_digest == sha1(texts[0])) == {"response": 1, "revisit": 3}


def test_broken_chunks_are_reported():
    whole = warc.chunked(b"abc" * 4000)
    assert warc.unchunked(whole) == b"abc" * 4000
    assert warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + whole[:-99]) is None


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    names = {"xx": "abcde", "yy": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(names[k], k=5)) for _ in range(20)), k)
            for i, k in enumerate(["xx", "yy"] * 40)]
    odd = [(100, None, "xx"), (101, "", None), (102, "123 !?", "yy"), (103, "aceda", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    trees = language_id.fit_languages(docs.where("doc_id < 60 OR doc_id >= 100"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, trees, ["doc_id"]).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "xx"]
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_trees_kept_as_a_table_give_the_same_languages(spark):
    rng = random.Random(12)
    letters = {"hot": "abcdefghijklmnop", "rare": "ijklmnop"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(30)), k)
            for i, k in enumerate(["hot"] * 60 + ["rare"] * 3)]
    more = [(100, None, None), (101, "12 !?", None), (102, "Ünseen wörds", None), (103, "qrst mnrs", None)]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
    whole, stored = ({r.doc_id: r for r in language_id.identify_languages(
        docs, language_id.fit_languages(docs, max_strings=n), ["doc_id"]).collect()} for n in (10 ** 6, 50))
    assert len(stored) == len(rows) + len(more)
    assert {i: r.lang_pred for i, r in stored.items()} == {i: r.lang_pred for i, r in whole.items()}
    assert all(stored[i].score == pytest.approx(r.score, rel=1e-3) for i, r in whole.items())
    assert all(stored[i].lang_pred == "rare" for i in (60, 61, 62))


def test_code_lengths_follow_the_escape_rule():
    strings, starts = language_id.byte_strings([b"abab", b"ba"])
    assert list(starts) == [0, 4]
    keys, counts = np.unique(strings, return_counts=True)
    trees = language_id.ContextTrees(["x"], keys, np.zeros(len(keys), int), counts.astype(float))
    # "\n\n\n" was followed by a and by b, once each: 1 of 2 + 2 kinds
    assert trees.code_lengths([b"a"])[0, 0] == pytest.approx(2.0)
    # an unseen byte escapes from all four contexts and then costs 8 bits
    total, kinds = 6, 2
    assert trees.code_lengths([b"c"])[0, 0] == pytest.approx(
        3 * -np.log2(2 / 4) - np.log2(kinds / (total + kinds)) + 8)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        words, bad, junk = prose(rng, rng.randint(20, 90)), i % 5 == 0, i % 7 == 0
        if bad:
            for _ in range(1 + len(words) // 30):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "Grobniks", "gr0bnik"]))
        rows.append((i, (" ### | " if junk else " ").join(words)))
        labels.append((i, int(bad), int(not junk)))
    rows += [(900, None), (901, "")]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame([*labels, (902, None, None)], "doc_id long, toxic int, quality int"))


def test_toxic_texts_score_higher(spark, labelled):
    docs, labels = labelled
    lexicon = toxicity.fit_lexicon(docs, labels.where("doc_id < 250"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon, ["doc_id"]).collect()}
    assert len(found) == 402
    assert np.mean([(found[i] >= 0.5) == (i % 5 == 0) for i in range(250, 400)]) > 0.95
    assert found[900] < 0.5 and found[901] < 0.5
    none = toxicity.fit_lexicon(docs, labels.limit(0))
    assert max(r.score for r in toxicity.score_toxicity(docs, none, ["doc_id"]).collect()) < 0.01


def test_exception_phrases_hide_terms():
    automaton = toxicity.Lexicon({"trash": 1.0}, ("trash can",)).automaton()
    assert toxicity.count_terms(automaton, "a trash can, trash and catrash") == Counter({0: 1})


def test_quality_is_learned_from_statistics(spark, labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels.where("doc_id < 250"))
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert len(found) == 402 and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[i] >= 0.5) == (i % 7 != 0) for i in range(250, 400)]) > 0.95
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_isotonic_pools_violators():
    values, means = quality.isotonic(np.arange(4.0), np.array([0.0, 1.0, 0.5, 1.0]), np.ones(4))
    assert list(means) == [0.0, 0.75, 1.0] and list(values) == [0.0, 1.5, 3.0]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for found in (jaccard.similar_groups(none), mixing.mix_sources(none),
                  line_dedup.drop_shared_passages(none)):
        assert found.count() == 0
