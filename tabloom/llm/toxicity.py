"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first: look-alike letters of other scripts, digits and signs written for
letters become the letters they stand for.  Terms are beginnings of words, so that inflected
forms count.  An Aho-Corasick automaton finds all terms and exception phrases in one pass; a
term inside an exception phrase doesn't count.  The weights of the terms found are summed,
divided by the text's length and turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out, saved, table

MAX_LABELLED = 10_000
CANDIDATES = 500
TERM_LETTERS = range(3, 9)
SPARSITY = 3e-4

# phrases in which a word often used as an insult is none
EXCEPTIONS = ("clown fish", "pathetic fallacy", "trash bag", "trash bin", "trash can")

# Latin letters, each with the Cyrillic and Greek letters, digits and signs written for it;
# i, l, 1, | and ! look alike, so all of them count as i
LOOKALIKES = {
    "a": "аα4@", "b": "вβ", "c": "сϲ€", "d": "ԁ", "e": "еε3", "h": "нһ", "i": "іιl1|!",
    "j": "јϳ", "k": "кκ", "m": "м", "n": "η", "o": "оοσ0", "p": "рρ", "q": "ԛ", "s": "ѕ5$",
    "t": "тτ7", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ",
}


def folded(text: Column) -> Column:
    """Lower case, with look-alikes as the letters they stand for."""
    written = "".join(LOOKALIKES.values())
    meant = "".join(letter * len(signs) for letter, signs in LOOKALIKES.items())
    return F.translate(F.lower(text), written, meant)


def bounded_labels(labels: DataFrame, id_col: str, label_col: str,
                   most: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, label)``: all labelled ids, or about ``most`` of them chosen by hash."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).distinct()
    share = min(1.0, most / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, folded exception phrases, and the score without any term."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(term, (len(term), number))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def count_terms(automaton: ahocorasick.Automaton, text: str) -> Counter:
    """How often each term begins a word outside the exception phrases."""
    counts, places, safe = Counter(), [], []
    for last, (length, number) in automaton.iter(text) if len(automaton) else ():
        start = last - length + 1
        if start and text[start - 1].isalpha():
            continue
        if number is None:
            safe.append((start, last))
            continue
        counts[number] += 1
        places.append((start, last, number))
    if safe:
        counts = Counter(number for start, last, number in places
                         if not any(a <= start and last <= b for a, b in safe))
    return counts


def _per_length(text: str) -> float:
    """What one occurrence counts: less in a longer text."""
    return 1000 / (len(text) + 200)


def _densities(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [count_terms(automaton, t) for t in batch.column(1).to_pylist()]
            share = [_per_length(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([[n * x for n in c.values()] for c, x in zip(found, share)],
                          pa.list_(pa.float64()))], ["label", "terms", "densities"])
    return run


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over texts, by label, of each word beginning's density and its square."""
    for batch in batches:
        sums: dict[tuple[int, str], list[float]] = {}
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            share, counts = _per_length(text), Counter(re.findall(r"[^\W\d_]+", text))
            begin = Counter()
            for word, n in counts.items():
                for k in TERM_LETTERS:
                    if k <= len(word):
                        begin[word[:k]] += n
            for term, n in begin.items():
                row = sums.setdefault((label, term), [0, 0.0, 0.0])
                row[0] += 1
                row[1] += n * share
                row[2] += (n * share) ** 2
        columns = list(zip(*((*key, *row) for key, row in sums.items()))) or [()] * 5
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["label", "term", "n", "total", "squares"])


def _weigh(inputs: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with weights of 0 or more, most of them 0 (proximal gradient)."""
    scale = np.maximum(np.sqrt((inputs ** 2).mean(0)), 1e-9)
    x = inputs / scale
    step = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + 1)
    weight = ahead = np.zeros(x.shape[1])
    offset = ahead_offset = float(np.log(label.mean() / (1 - label.mean())))
    for i in range(400):
        wrong = 1 / (1 + np.exp(-np.clip(x @ ahead + ahead_offset, -30, 30))) - label
        new = np.maximum(ahead - step * (x.T @ wrong / len(x) + SPARSITY), 0)
        new_offset = ahead_offset - step * wrong.mean()
        ahead = new + i / (i + 3) * (new - weight)
        ahead_offset = new_offset + i / (i + 3) * (new_offset - offset)
        weight, offset = new, new_offset
    return weight / scale, offset


def fit_lexicon(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                id_col: str = "doc_id", text_col: str = "text",
                exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn terms and weights from about ``MAX_LABELLED`` labelled texts.

    Candidates are the word beginnings whose density differs most between toxic and clean
    texts.  Without labelled texts of both kinds the lexicon is empty and every score is 0.
    """
    chosen = bounded_labels(labels, id_col, label_col)
    texts = saved(docs.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col)).alias("text"))
                  .where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
                  .select("label", "text"), "labelled-texts")
    n_toxic, n = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < n_toxic < n:
        return Lexicon({}, offset=-30.0)

    def mean(column: str, label: int) -> Column:
        rows = n_toxic if label else n - n_toxic
        return F.sum(F.when(F.col("label") == label, F.col(column)).otherwise(0)) / rows

    spread = F.sqrt(mean("squares", 1) / n_toxic + mean("squares", 0) / (n - n_toxic))
    rows = (texts.mapInArrow(_beginnings, "label int, term string, n long, total double, "
                             "squares double")
            .groupBy("term").agg(F.sum(F.col("n") * F.col("label")).alias("toxic"),
                                 ((mean("total", 1) - mean("total", 0)) / spread).alias("apart"))
            .where("toxic >= 3 AND apart > 0").orderBy(F.desc("apart"), "term")
            .limit(CANDIDATES).collect())
    names = [r["term"] for r in rows]
    written = str.maketrans({sign: letter for letter, signs in LOOKALIKES.items() for sign in signs})
    safe = tuple(x.lower().translate(written) for x in exceptions)
    found = texts.mapInArrow(_densities(Lexicon(dict.fromkeys(names, 1.0), safe)),
                             "label int, terms array<int>, densities array<double>").collect()
    inputs = np.zeros((len(found), len(names)))
    for row, text in zip(inputs, found):
        row[text["terms"]] = text["densities"]
    weights, offset = _weigh(inputs, np.array([r["label"] for r in found], float))
    return Lexicon({x: float(w) for x, w in zip(names, weights) if w > 0}, safe, offset)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        automaton, weights = lexicon.automaton(), list(lexicon.terms.values())
        for batch in batches:
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            total = np.array([_per_length(t) * sum(
                weights[k] * n for k, n in count_terms(automaton, t).items()) for t in texts])
            score = 1 / (1 + np.exp(-np.clip(total + lexicon.offset, -500, 500)))
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)],
                                             [*kept, "score"])
    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str],
                   text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability of being toxic.

    Whole texts are scored; a null or empty text scores like one without any term.  A kept
    column ``score`` is replaced.
    """
    rows = docs.select(*keep, folded(F.col(text_col)).alias("_text")).drop("score")
    schema = rows.drop("_text").withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(lexicon)), schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 5, 0))
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    return score_toxicity(docs, fit_lexicon(docs, labels), ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
