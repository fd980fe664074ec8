"""Ranks documents for search texts by the words they share, rare words first.

Tasks index the documents they read, for the searched terms only, and send on the best few for each
text. A search first goes term by term through its short lists and sums them up into one list. This
list then takes part, as one more term with a known bound, in a walk over blocks of documents: a
block is read only if its bounds together can still reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.llm.words import LETTERS_AND_DIGITS, HashIndex, slices, split_words

#: Documents listed for each search text.
TOP = 10
#: Characters of search texts that are searched in one pass; the driver and each task hold so many.
PASS_CHARS = 8 << 20
#: Documents of a block that is read or skipped as a whole, and blocks read between two looks at the best.
BLOCK_DOCS = 64
BLOCKS_AT_ONCE = 16
#: A list is short if it holds at most this part of a task's documents.
SHORT = 1 / 16


@dataclass
class Searches:
    """Search texts as numbered terms with their number of repeats."""

    keys: pa.Array
    index: HashIndex
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, keys: pa.Array, texts: list[str]) -> Searches:
        words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        index = HashIndex(hashes)
        each = [np.unique(np.searchsorted(index.keys, hashes[a:b]), return_counts=True) for a, b in zip(words.first, words.first[1:], strict=False)]
        return cls(keys, index, [x[0] for x in each], [x[1] for x in each])


def _postings(index: HashIndex, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each searched term and text that holds it: term, text and number; and all terms of each text."""
    term, doc, times, length = [], [], [], np.zeros(len(texts), dtype=np.int64)
    for row, part in slices(texts):
        words = split_words(part, LETTERS_AND_DIGITS)
        length[row : row + len(part)] = words.counts
        at, own = index.find(words.hashes())
        code, n = np.unique(own * len(part) + words.text_of()[at], return_counts=True)
        term.append(code // len(part))
        doc.append(code % len(part) + row)
        times.append(n)
    if not term:
        return (np.zeros(0, np.int64),) * 3 + (length,)
    term, doc, times = (np.concatenate(x) for x in (term, doc, times))
    order = np.argsort(term, kind="stable")
    return term[order], doc[order], times[order], length


class Index:
    """The lists of one task: for each searched term, its documents in order and what it adds to their scores."""

    def __init__(self, n_terms: int, n_docs: int, term: np.ndarray, doc: np.ndarray, score: np.ndarray):
        self.n_docs, self.doc, self.score = n_docs, doc, score
        self.first = np.searchsorted(term, np.arange(n_terms + 1))
        self.n_blocks = -(-n_docs // BLOCK_DOCS)
        self.skips: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.total = np.zeros(n_docs, dtype=np.int64)

    def _skips(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each block of documents starts in a long list, and the greatest score in it."""
        if term not in self.skips:
            a, b = self.first[term], self.first[term + 1]
            start = a + np.searchsorted(self.doc[a:b], np.arange(self.n_blocks + 1) * BLOCK_DOCS)
            bound = np.zeros(self.n_blocks, dtype=np.int64)
            np.maximum.at(bound, self.doc[a:b] // BLOCK_DOCS, self.score[a:b])
            self.skips[term] = start, bound
        return self.skips[term]

    def search(self, terms: np.ndarray, repeats: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents and their scores, best first; equal ones in order."""
        size = self.first[terms + 1] - self.first[terms]
        short = size <= SHORT * self.n_docs
        # Term at a time: all short lists become one.
        at = _ranges(self.first[terms[short]], size[short])
        docs, place = np.unique(self.doc[at], return_inverse=True)
        sums = np.zeros(len(docs), dtype=np.int64)
        np.add.at(sums, place, self.score[at] * np.repeat(repeats[short], size[short]))
        starts = np.searchsorted(docs, np.arange(self.n_blocks + 1) * BLOCK_DOCS)
        bound = np.zeros(self.n_blocks, dtype=np.int64)
        np.maximum.at(bound, docs // BLOCK_DOCS, sums)
        # Document at a time: that list and the long ones, block by block.
        lists = [(self.doc, self.score, int(n), *self._skips(int(t))) for t, n in zip(terms[~short], repeats[~short], strict=True)]
        for _, _, n, _, own in lists:
            bound += n * own
        lists.append((docs, sums, 1, starts, bound))
        least = max(1, int(np.partition(sums, -top)[-top]) if len(sums) >= top else 1)
        best = best_score = np.zeros(0, dtype=np.int64)
        block = 0
        while block < self.n_blocks:
            # A block that can only equal the worst of the best is read: its documents may come first.
            read = block + np.flatnonzero(bound[block:] >= least)[:BLOCKS_AT_ONCE]
            if not len(read):
                break
            seen = []
            for doc, score, n, start, _ in lists:
                at = _ranges(start[read], start[read + 1] - start[read])
                self.total[doc[at]] += n * score[at]
                seen.append(doc[at])
            seen = np.unique(np.concatenate(seen))
            best, best_score = np.concatenate([best, seen]), np.concatenate([best_score, self.total[seen]])
            self.total[seen] = 0
            order = np.lexsort((best, -best_score))[:top]
            best, best_score = best[order], best_score[order]
            if len(best) == top:
                least = max(least, int(best_score[-1]))
            block = int(read[-1]) + 1
        return best[best_score > 0], best_score[best_score > 0]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def _passes(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The search texts, so many at a time that the driver and the tasks can hold them."""
    keys: list = []
    texts: list[str] = []
    size = 0
    for key, text in items.toLocalIterator():
        keys.append(key)
        texts.append(text)
        size += len(text)
        if size >= PASS_CHARS:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _statistics(rows: DataFrame, index: HashIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each searched term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.keys) + 2, dtype=np.int64)
        for batch in batches:
            term, _, _, length = _postings(index, batch.column(1))
            total[2:] += np.bincount(term, minlength=len(index.keys))
            total[:2] += (length > 0).sum(), length.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    total = np.zeros(len(index.keys) + 2, dtype=np.int64)
    for place, n in rows.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = n
    return int(total[0]), int(total[1]), total[2:]


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """The `top` documents for each search text: item, rank (from 1), key and score.

    Terms are runs of ASCII letters and digits, in lower case, and of characters beyond ASCII. A term
    weighs more the fewer documents hold it, and counts less each time it is repeated in a document,
    the more so in long ones. Scores are integers; equal ones are ranked by key, nulls first. Only
    documents that share a term are listed. Null and empty texts match nothing, on either side;
    repeated rows are documents, or search texts, of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_key).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    schema = f"item {wanted.schema['item'].dataType.simpleString()}, search long, key {rows.schema['key'].dataType.simpleString()}, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    n_searches = 0
    for keys, texts in _passes(wanted):
        searches = Searches.of(pa.array(keys), texts)
        found = found.unionAll(_search(rows, searches, n_searches, schema, top))
        n_searches += len(texts)
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item", "rank", "key", "score")


def _search(rows: DataFrame, searches: Searches, n_before: int, schema: str, top: int) -> DataFrame:
    n_docs, n_terms, holders = _statistics(rows, searches.index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In order of keys, so that equal scores are in the right order.
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_start"))
            term, doc, times, length = _postings(searches.index, batch.column(1))
            size = 100 - 75 + 75 * length * n_docs // max(1, n_terms)
            score = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * size[doc]))
            index = Index(len(weight), len(batch), term, doc, score)
            best = [index.search(t, n, top) for t, n in zip(searches.terms, searches.repeats, strict=True)]
            item = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
            if len(item):
                keys = batch.column(0).take(pa.array(np.concatenate([x[0] for x in best])))
                yield pa.RecordBatch.from_arrays([searches.keys.take(pa.array(item)), pa.array(n_before + item), keys, pa.array(np.concatenate([x[1] for x in best]))], ["item", "search", "key", "score"])

    return rows.mapInArrow(search, schema)
