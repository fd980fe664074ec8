"""Benchmark decontamination by greedy string tiling.

Short runs of words that a document shares with a test item are the seeds. From them, the longest
run that both share is marked first, then the next longest among unmarked words, and so on. The
tiles' share of the test item's words tells whether the item leaked, also when its sentences were
put in another order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.words import LETTERS_AND_DIGITS, HashIndex, Words, run_hashes, slices, split_words, text_buffer

#: Words in the shortest tile. Rolling hashes of so many words find the seeds.
LEAST_TILE = 4
#: Part of a test item's words that tiles must cover for the item to count as leaked.
LEAST_COVER = 0.6
#: Test items are taken in blocks of so many characters, each matched in a pass of its own over the documents.
BLOCK_CHARS = 32 << 20
#: A character of a script that is written without blanks, or punctuation that goes with it.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[\x{3000}-\x{303F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


def _words(texts: pa.Array) -> Words:
    """Runs of letters and digits; in scripts without blanks, each character is a word."""
    # All of these characters start with a byte from E0 on.
    if (text_buffer(texts)[0] >= 0xE0).any():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return split_words(texts, LETTERS_AND_DIGITS)


class Items:
    """A block of test items, indexed by the hashes of all runs of `tile` words; with `whole`, only items of just so many."""

    def __init__(self, texts: list[str | None], tile: int = LEAST_TILE, whole: bool = False):
        words = _words(pa.array(texts, pa.large_string()))
        self.tile, self.sizes = tile, words.counts
        at = np.flatnonzero(words.whole_runs(tile) & (~np.bool_(whole) | (words.counts[words.text_of()] == tile)))
        hashes = run_hashes(words.hashes(), tile)[at] if len(at) else np.zeros(0, np.uint64)
        self.index = HashIndex(hashes)
        number = np.searchsorted(self.index.keys, hashes)
        order = np.argsort(number, kind="stable")
        self.first = np.searchsorted(number[order], np.arange(len(self.index.keys) + 1))
        self.item = words.text_of()[at][order]
        self.place = (at - words.first[words.text_of()[at]])[order]

    def seeds(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places where a document's runs stand in items: the run's number, item and place in it."""
        at, key = self.index.find(hashes)
        n = self.first[key + 1] - self.first[key]
        entry = np.repeat(self.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.item[entry], self.place[entry]


def tiles(places: np.ndarray, seeds: np.ndarray, tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of one item and one document.

    `seeds[i]` and `places[i]` are starts of equal runs of `tile` words in the document and the
    item. Returns non-overlapping tiles (place in the item, place in the document, words), the
    longest first; among equally long ones, the first in the item and then in the document.
    """
    order = np.lexsort((places, places - seeds))
    p, s = places[order], seeds[order]
    new = np.flatnonzero((np.diff(p - s) != 0) | (np.diff(p) != 1)) + 1
    starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(p)]])
    queue = [(-(int(b - a) + tile - 1), int(p[a]), int(s[a])) for a, b in zip(starts, ends, strict=True)]
    heapq.heapify(queue)
    marked: tuple[set[int], set[int]] = (set(), set())
    found = []
    while queue:
        size, at, by = heapq.heappop(queue)
        free, run = [], 0
        for k in range(-size + 1):
            if k < -size and at + k not in marked[0] and by + k not in marked[1]:
                run += 1
            elif run:
                free.append((-run, at + k - run, by + k - run))
                run = 0
        if free == [(size, at, by)]:
            found.append((at, by, -size))
            marked[0].update(range(at, at - size))
            marked[1].update(range(by, by - size))
        else:
            for part in free:
                if -part[0] >= tile:
                    heapq.heappush(queue, part)
    return found


def _leaks(block: list[Items], texts: pa.Array, least_cover: float) -> list[tuple[int, int, float, int]]:
    """Text number, item number, covered part of the item, and number of tiles."""
    found = []
    for row, part in slices(texts):
        words = _words(part)
        if len(words.start):
            hashes = words.hashes()
            for items in block:
                found += [(row + doc, *leak) for doc, *leak in _matches(items, words, hashes, least_cover)]
    return found


def _matches(items: Items, words: Words, hashes: np.ndarray, least_cover: float) -> list[tuple[int, int, float, int]]:
    """`_leaks` of one slice of texts."""
    found = []
    if len(items.index.keys):
        at, item, place = items.seeds(run_hashes(hashes, items.tile))
        whole = words.whole_runs(items.tile)[at]
        at, item, place = at[whole], item[whole], place[whole]
        pair = words.text_of()[at] * len(items.sizes) + item
        order = np.argsort(pair, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else []:
            doc, own = divmod(int(pair[group[0]]), len(items.sizes))
            # Tiles cover no more of the item than all seeds together do.
            starts = np.unique(place[group])
            reach = np.minimum(np.diff(starts, append=starts[-1] + items.tile), items.tile).sum()
            if reach >= least_cover * items.sizes[own]:
                matches = tiles(place[group], at[group], items.tile)
                cover = sum(m[2] for m in matches) / items.sizes[own]
                if cover >= least_cover:
                    found.append((doc, own, float(cover), len(matches)))
    return found


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The test items in blocks of bounded size; the driver holds one block at a time."""
    keys: list = []
    texts: list[str] = []
    size = 0
    for key, text in items.toLocalIterator():
        keys.append(key)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", least_cover: float = LEAST_COVER, tile: int = LEAST_TILE) -> DataFrame:
    """One row for each document and test item found in it: key, item, cover and tiles.

    An item of fewer words than a tile matches as one whole run. In scripts without blanks, each
    character counts as a word. Null and empty texts match nothing, on either side. Repeated rows of `docs` give repeated rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    schema = f"key {rows.schema['key'].dataType.simpleString()}, item {wanted.schema['item'].dataType.simpleString()}, cover double, tiles int"
    found = docs.sparkSession.createDataFrame([], schema)
    for item_keys, texts in _item_blocks(wanted):
        found = found.unionAll(_scan(rows, item_keys, [Items(texts, tile), *(Items(texts, n, whole=True) for n in range(1, tile))], schema, least_cover))
    return found


def _scan(rows: DataFrame, item_keys: list, block: list[Items], schema: str, least_cover: float) -> DataFrame:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = defaultdict(list)
            for doc, item, cover, n in _leaks(block, batch.column(1), least_cover):
                columns["doc"].append(doc)
                columns["item"].append(item_keys[item])
                columns["cover"].append(cover)
                columns["tiles"].append(n)
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns["doc"])), pa.array(columns["item"]), pa.array(columns["cover"]), pa.array(columns["tiles"], pa.int32())], ["key", "item", "cover", "tiles"]
                )

    return rows.mapInArrow(scan, schema)
