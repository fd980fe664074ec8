"""Severity of toxic language by cumulative-link ordinal regression.

Grades 0 to K are ordered. One weight per word is shared by all grades; K ascending thresholds cut
the weighted sum of a document's words: P(grade > k) = logistic(sum of weights - threshold k). The
expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.words import LETTERS, HashIndex, mix, slices, split_words

#: The model is fitted on at most so many labelled documents, chosen by a hash of their key.
SAMPLE_DOCS = 8_000
#: Words in fewer documents of the sample than this are left out of the model...
LEAST_DOCS = 5
#: ... and so are words whose share of the graded documents differs by less than these standard errors.
LEAST_SIGNAL = 4.0
STEPS = 1000
#: Strength of the pull of each weight towards 0, in documents.
SHRINKAGE = 0.05
#: Words also count by their first bytes, which catches inflected and compound forms.
STEM_BYTES = (4, 6)


def document_words(texts: pa.Array, index: HashIndex | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and stems of each text: text numbers, and hashes or their numbers in `index`."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if index is None else np.int64)]
    for row, part in slices(texts):
        words = split_words(part, LETTERS)
        stems = [words.heads(n) for n in STEM_BYTES]
        values = np.concatenate([words.hashes(), *(mix(s.hashes() + np.uint64(n)) for s, n in zip(stems, STEM_BYTES, strict=True))])
        text_of = np.tile(words.text_of(), 1 + len(stems))
        if index is not None:
            at, values = index.find(values)
            text_of = text_of[at]
        order = np.lexsort((values, text_of))
        text_of, values = text_of[order], values[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (np.diff(text_of) > 0) | (values[1:] != values[:-1])
        rows.append(row + text_of[new])
        found.append(values[new])
    return np.concatenate(rows), np.concatenate(found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Weights of the words in `index`, and ascending thresholds between the grades."""

    index: HashIndex
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text (row) and threshold (column), the probability of a higher grade."""
        rows, words = document_words(texts, self.index)
        latent = np.bincount(rows, self.weights[words], minlength=len(texts)) if len(rows) else np.zeros(len(texts))
        return _logistic(latent[:, None] - self.thresholds)


def fit_severity(rows: np.ndarray, words: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Fits the model to documents given as pairs (document number, hash of one of its words).

    Maximises the likelihood of the grades by gradient ascent with adaptive steps. With one grade
    only, no word carries weight.
    """
    n, top = len(grades), int(grades.max(initial=0))
    keys, number, count = np.unique(words, return_inverse=True, return_counts=True)
    high = grades > 0
    rate, seen = high.mean() if n else 0.0, np.bincount(number, high[rows].astype(float), minlength=len(keys))
    signal = np.abs(seen - count * rate) / np.sqrt(count * rate * (1 - rate) + 1e-9)
    kept = (count >= LEAST_DOCS) & (signal >= LEAST_SIGNAL)
    index = HashIndex(keys[kept])
    column = np.cumsum(kept) - 1
    use = kept[number]
    rows, column = rows[use], column[number[use]]
    weights = np.zeros(len(index.keys))
    # Start where each threshold alone fits the share of higher grades; steps keep the order.
    tail = np.array([(grades > k).mean() if n else 0.5 for k in range(max(top, 1))])
    thresholds = -np.log(np.clip(tail, 1e-4, 1 - 1e-4) / np.clip(1 - tail, 1e-4, 1))
    first, second = [np.zeros(len(weights) + len(thresholds)) for _ in range(2)]
    for step in range(1, STEPS + 1 if top and len(weights) else 1):
        latent = np.bincount(rows, weights[column], minlength=n)
        cut = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(cut[grades + 1] - latent), _logistic(cut[grades] - latent)
        upper_slope, lower_slope = upper * (1 - upper), lower * (1 - lower)
        p = np.maximum(upper - lower, 1e-9)
        by_doc = (lower_slope - upper_slope) / p
        up = np.bincount(grades, upper_slope / p, minlength=top + 1)[:top]
        down = np.bincount(grades, lower_slope / p, minlength=top + 1)[1:]
        slope = np.concatenate([np.bincount(column, by_doc[rows], minlength=len(weights)) - SHRINKAGE * weights, up - down]) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights += move[: len(weights)]
        thresholds = np.maximum.accumulate(thresholds + move[len(weights) :])
    return SeverityModel(index, weights, thresholds)


def grade_by_evidence(rows: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 clean, 1 toxic, 2 toxic with more signs of it than the median.

    The signs are the words that a first fit on the yes/no labels gives positive weights.
    """
    model = fit_severity(rows, words, toxic.astype(np.int64))
    signs = model.index.keys[model.weights > 0]
    hits = np.bincount(rows[np.isin(words, signs)], minlength=len(toxic))
    return np.where(toxic, 1 + (hits > np.median(hits[toxic] if toxic.any() else [0])), 0)


def fit_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> SeverityModel:
    """Fits on up to `SAMPLE_DOCS` documents that have a text and a yes/no label; rows with nulls are passed over.

    Of rows that share a key, the least text counts, and it is toxic if any label says so.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(toxic).cast("boolean").alias("toxic"))
        .where("key is not null and toxic is not null").groupBy("key").agg(F.max("toxic").alias("toxic"))
        # Labels of other documents must not use up the sample.
        .join(texts.select("key"), "key", "left_semi")
        .orderBy(F.xxhash64("key"), "key").limit(SAMPLE_DOCS)
    )

    def sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = document_words(batch.column(0))
            split = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([words[a:b].tobytes() for a, b in zip(split[:-1], split[1:], strict=True)], pa.binary())], ["toxic", "words"]
            )

    # The sample's keys are a bounded number of long values, so they can go to every executor.
    found = texts.join(F.broadcast(chosen), "key").groupBy("key", "toxic").agg(F.min("text").alias("text")).select("text", "toxic").mapInArrow(sparse, "toxic boolean, words binary").toArrow()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in found["words"].to_pylist()]
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    words = np.concatenate([*sets, np.zeros(0, np.uint64)])
    is_toxic = np.array(found["toxic"].to_pylist(), dtype=bool)
    return fit_severity(rows, words, grade_by_evidence(rows, words, is_toxic))


def score_severity(docs: DataFrame, model: SeverityModel, key: str, text: str = "text") -> DataFrame:
    """One row per document: key, severity (expected grade), grade (likeliest) and toxic (any grade over 0).

    A null text scores like an empty one.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(batch.column(1))
            exactly = -np.diff(np.concatenate([np.ones((len(above), 1)), above, np.zeros((len(above), 1))], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(exactly.argmax(axis=1), pa.int32()), pa.array(above[:, 0] >= 0.5)], ["key", "severity", "grade", "toxic"]
            )

    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, severity double, grade int, toxic boolean")
