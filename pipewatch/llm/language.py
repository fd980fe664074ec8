"""Language identification as a mixture: what share of a document is written in which language.

Each language is a distribution over letter trigrams, learned from all labelled documents. A word's
likelihood in a language is the product over its trigrams. Expectation-maximisation then estimates
the languages' shares of each document; further languages join the document's set only while its
likelihood, less a penalty for each language, grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.words import LETTERS, Words, slices, split_words

#: Trigrams are counted in so many classes.
GRAMS = 1 << 16
#: Added to each class's count, so that unseen trigrams stay possible.
SMOOTHING = 0.5
#: Rounds of expectation-maximisation; shares move by under a percent after these.
ROUNDS = 8
#: A further language must raise the log likelihood by this times the log of the word count...
PENALTY = 3.0
#: ... and hold this share of the document.
LEAST_SHARE = 0.05
#: The prediction for texts without a letter.
UNDETERMINED = "und"


def _trigrams(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The letter words of each text, and for each of their bytes the class of the trigram around it."""
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
    words = split_words(ended, LETTERS)
    padded = np.concatenate([[np.uint8(32)], words.data, [np.uint8(32)]]).astype(np.uint32)
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    return words, (code * np.uint32(2654435761)) >> np.uint32(16)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language in a partition; columns text and lang."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, texts in slices(batch.column(0)):
            words, grams = _trigrams(texts)
            langs = batch.column(1).slice(row, len(texts)).dictionary_encode()
            names, code = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            own = np.repeat(np.repeat(code, words.counts), words.end - words.start).astype(np.int64)
            # The letters of all words in order are the bytes inside words in order.
            edges = np.zeros(len(grams) + 1, dtype=np.int8)
            edges[words.start] += 1
            edges[words.end] -= 1
            inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
            found = np.bincount(own * GRAMS + grams[inside], minlength=len(names) * GRAMS)
            for k, name in enumerate(names):
                counts[name] = counts.get(name, 0) + found[k * GRAMS : (k + 1) * GRAMS]
    for name, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(n[seen], pa.int64())],
            ["lang", "gram", "n"],
        )


@dataclass
class LanguageModel:
    """The log probability of each trigram class (column) in each language (row)."""

    names: list[str]
    log_p: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's share of each language, and which languages its set holds.

        Texts without letter words have share 0 of every language and an empty set.
        """
        shares = np.zeros((len(texts), len(self.names)))
        chosen = np.zeros(shares.shape, dtype=bool)
        if not self.names:
            return shares, chosen
        for row, part in slices(texts):
            words, grams = _trigrams(part)
            rows = np.flatnonzero(words.counts)
            if len(rows):
                log_p = np.empty((len(words.start), len(self.names)))
                for k, own in enumerate(self.log_p):
                    sums = np.concatenate([[0.0], np.cumsum(own[grams])])
                    log_p[:, k] = sums[words.end] - sums[words.start]
                shares[row + rows], chosen[row + rows] = _language_sets(log_p, words.counts[rows])
        return shares, chosen


def _mixture(p: np.ndarray, n: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages that make a document's words likeliest, and that log likelihood."""
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = p * np.repeat(share, n, axis=0)
        total = part.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(part / total, first, axis=0) / n[:, None]
    total = (p * np.repeat(share, n, axis=0)).sum(axis=1) + 1e-300
    return share, np.add.reduceat(np.log(total), first)


def _language_sets(log_p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log_p: a word's log probability by language; n: the words of each document."""
    best = log_p.max(axis=1, keepdims=True)
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    p = np.exp(np.maximum(log_p - best, -60))
    everything = np.ones((len(n), log_p.shape[1]), dtype=bool)
    share, _ = _mixture(p, n, everything)
    # One language: the likeliest alone. Further ones join in the order of their shares.
    alone = np.add.reduceat(log_p - best, first, axis=0)
    top = alone.argmax(axis=1)
    chosen = np.zeros_like(everything)
    chosen[np.arange(len(n)), top] = True
    score, result = alone.max(axis=1), np.where(chosen, share, 0)
    order = np.argsort(-np.where(chosen, 2, share), axis=1, kind="stable")
    open_rows = np.arange(len(n))
    for size in range(1, log_p.shape[1]):
        following = order[open_rows, size]
        open_rows = open_rows[share[open_rows, following] >= LEAST_SHARE]
        if not len(open_rows):
            break
        wider = chosen[open_rows].copy()
        wider[np.arange(len(open_rows)), order[open_rows, size]] = True
        own = np.zeros(len(n), dtype=bool)
        own[open_rows] = True
        new_share, new_score = _mixture(p[np.repeat(own, n)], n[open_rows], wider)
        better = new_score - score[open_rows] > PENALTY * np.log(n[open_rows] + 1)
        open_rows, kept = open_rows[better], better
        chosen[open_rows], score[open_rows] = wider[kept], new_score[kept]
        result[open_rows] = new_share[kept]
    return result, chosen


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns the trigram distributions of every language in column `lang`.

    Counts cover all rows with a text and a language. The model has one row of 65,536 numbers for
    each language, whatever the number of documents.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_counts, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(pc.unique(counts["lang"]).to_pylist())
    table = np.full((len(names), GRAMS), SMOOTHING)
    rows = pc.index_in(counts["lang"], pa.array(names, counts["lang"].type)).to_numpy()
    table[rows, counts["gram"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str | Column, text: str = "text", keep_text: bool = False) -> DataFrame:
    """One row per document: key, lang_pred, score and langs, and text with `keep_text`.

    `lang_pred` is the language with the largest share, `score` that share, and `langs` the whole
    set, largest share first. A null text and one without a letter give `und`, 0 and an empty set.
    """
    rows = docs.select(F.col(key).alias("key") if isinstance(key, str) else key.alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            shares, chosen = model.shares(texts)
            lettered = _has_letter(texts) & chosen.any(axis=1)
            order = np.argsort(-np.where(chosen, shares + 1, 0), axis=1, kind="stable")
            langs = [[model.names[k] for k in order[d, : chosen[d].sum()]] if lettered[d] else [] for d in range(len(texts))]
            score = np.where(lettered, shares.max(axis=1, initial=0), 0.0)
            columns = [batch.column(0), pa.array([x[0] if x else UNDETERMINED for x in langs], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(langs, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*columns, *([texts] if keep_text else [])], ["key", "lang_pred", "score", "langs", *(["text"] if keep_text else [])])

    return rows.mapInArrow(predict, f"key {key_type}, lang_pred string, score double, langs array<string>" + ", text string" * keep_text)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
