"""Packs documents into training windows of equal capacity with little padding.

Each task walks its documents once. Long ones are cut into full windows; what is left of each is
dealt, in groups of bounded size, over as few windows as its tokens need. Multiway differencing does
that: every piece starts as a partial partition with one used part, and the two most unbalanced
partitions are merged again and again, fullest part with emptiest. Documents may be cut, so what
still stands above a window's capacity fills the gaps in others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pipewatch.llm.words import Words, slices, split_words

#: Tokens of a window.
WINDOW = 4096
#: Tokens that are packed together: a group leaves less than one window empty.
GROUP_TOKENS = 1 << 21
#: Encoded words that a task remembers.
KNOWN_WORDS = 1 << 21

_PUNCTUATION, _ALNUM = (np.isin(np.arange(256), list(x.encode())) for x in (punctuation, ascii_letters + digits))
#: Stands between words that are encoded together.
_BETWEEN = "\x01"


class WordEncoder:
    """Encodes texts word by word, each different word once.

    This needs a tokenizer that drops white space and never looks across it, nor from punctuation at
    a word's end to the letter or digit before it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        """The known words' hashes in ascending order, and where their ids lie in `ids`."""
        self.hashes = np.zeros(0, np.uint64)
        self.first = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after the other, and where each text's ids start."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        words = _without_punctuation(split_words(texts))
        hashes, example, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new[place == len(self.hashes)] = True
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
            ids = self._new_ids([data[a:b].decode() for a, b in spans])
            count = np.array([len(x) for x in ids])
            self.first = np.insert(self.first, place[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, place[new], count)
            self.hashes = np.insert(self.hashes, place[new], hashes[new])
            self.ids = np.concatenate([self.ids, *ids])
            place = np.searchsorted(self.hashes, hashes)
        count = self.count[place][word]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.repeat(self.first[place][word] - ends[:-1], count) + np.arange(ends[-1])], ends[words.first]

    def _new_ids(self, words: list[str]) -> list[np.ndarray]:
        def ids(text: str) -> np.ndarray:
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

        found = ids(f" {_BETWEEN} ".join(words))
        bounds = np.flatnonzero(found == ids(_BETWEEN)[0])
        if len(bounds) != len(words) - 1:  # a word holds the mark itself
            return [ids(w) for w in words]
        return [found[a + 1 : b] for a, b in zip([-1, *bounds.tolist()], [*bounds.tolist(), len(found)], strict=True)]


def _without_punctuation(words: Words) -> Words:
    """Makes ASCII punctuation that ends a word, after an ASCII letter or digit, a word of its own."""
    if not len(words.start):
        return words
    last = np.maximum.accumulate(np.where(_PUNCTUATION[words.data], 0, np.arange(len(words.data))))[words.end - 1]
    split = (last >= words.start) & (last + 1 < words.end) & _ALNUM[words.data[last]]
    # The end of a special token's name, such as <|this|>, stays with it.
    cut = (last + 1)[split & ~np.isin(words.data[np.minimum(last + 1, len(words.data) - 1)], list(b"|>"))]
    start = np.sort(np.concatenate([words.start, cut]), kind="stable")
    return Words(words.data, start, np.sort(np.concatenate([words.end, cut]), kind="stable"), words.first + np.searchsorted(np.sort(cut), _starts(words)))


def _starts(words: Words) -> np.ndarray:
    """The place in the data of each text's first word, or where the next one would be."""
    return np.append(words.start, len(words.data))[words.first]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def difference(sizes: np.ndarray, n_parts: int) -> np.ndarray:
    """Deals sizes over parts with nearly equal sums, by multiway differencing: the part of each size.

    A partial partition keeps its used parts' surplus over its emptiest part, largest first, and a
    node for each: a size, or two nodes that share a part.
    """
    queue = [(-x, i, np.array([x]), np.array([i])) for i, x in enumerate(sizes.tolist())]
    heapq.heapify(queue)
    joined: list[np.ndarray] = []
    n_nodes = n_turns = len(sizes)
    while len(queue) > 1:
        _, _, a, a_nodes = heapq.heappop(queue)
        _, _, b, b_nodes = heapq.heappop(queue)
        # Parts that both sides use: the emptiest of one meets the fullest of the other.
        both = max(0, len(a) + len(b) - n_parts)
        i, j = len(a) - both, len(b) - both
        nodes = np.arange(n_nodes, n_nodes + both)
        joined.append(np.stack([a_nodes[i:], b_nodes[j:][::-1]]))
        n_nodes += both
        sums = np.concatenate([a[:i], b[:j], a[i:] + b[j:][::-1]])
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        if len(sums) == n_parts:
            sums -= sums[-1]
        heapq.heappush(queue, (-int(sums[0]), n_turns, sums, np.concatenate([a_nodes[:i], b_nodes[:j], nodes])[order]))
        n_turns += 1
    part = np.zeros(n_nodes, dtype=np.int64)
    if queue:
        part[queue[0][3]] = np.arange(len(queue[0][3]))
    for pair in reversed(joined):
        n_nodes -= pair.shape[1]
        part[pair] = part[n_nodes : n_nodes + pair.shape[1]]
    return part[: len(sizes)]


def fill_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places pieces in windows of at most `capacity`: piece, first token of it, and window, for each part placed.

    The number of windows rises until they hold everything; at most one of them could be left out.
    """
    # Tiny pieces are bundled, so that the work depends on the tokens and not on the number of pieces.
    least = max(1, capacity // 32)
    order = np.argsort(sizes, kind="stable")
    n_small = int(np.searchsorted(sizes[order], least))
    bundle = np.empty(len(sizes), dtype=np.int64)
    bundle[order[:n_small]] = np.unique(np.cumsum(sizes[order[:n_small]]) // least, return_inverse=True)[1]
    n_bundles = int(bundle[order[:n_small]].max(initial=-1)) + 1
    bundle[order[n_small:]] = n_bundles + np.arange(len(sizes) - n_small)
    n_windows = -(-int(sizes.sum()) // capacity)
    window = difference(np.bincount(bundle, weights=sizes).astype(np.int64), n_windows)[bundle]

    order = np.argsort(window, kind="stable")
    size = sizes[order]
    filled = np.bincount(window, weights=sizes, minlength=n_windows).astype(np.int64)
    end = np.cumsum(size) - (np.cumsum(filled) - filled)[window[order]]
    above = np.clip(end - capacity, 0, size)
    piece, first, place = order[size > above], np.zeros(int((size > above).sum()), np.int64), window[order][size > above]
    # Everything above capacity, end to end, is laid over all gaps, end to end.
    cut = above > 0
    over, gaps = np.cumsum(above[cut]), np.cumsum(np.clip(capacity - filled, 0, None))
    starts = np.unique(np.concatenate([[0], over, gaps]))
    starts = starts[starts < over[-1]] if len(over) else starts[:0]
    source = np.searchsorted(over, starts, side="right")
    within = starts - (over - above[cut])[source]
    return (
        np.concatenate([piece, order[cut][source]]),
        np.concatenate([first, (size - above)[cut][source] + within]),
        np.concatenate([place, np.searchsorted(gaps, starts, side="right")]),
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: key, start, ids, tokens, sequence and offset.

    A document is its text's ids and `end_id`; null and empty texts are `end_id` alone, and repeated
    rows are documents of their own. `ids` holds the document's ids from `start` on, as little-endian
    unsigned 32-bit numbers; they stand in window `sequence` from `offset` on. `tokens` is the
    document's length. `tokenizer_json` is the text of a tokenizer.json file, for a tokenizer that
    lowers case, drops white space and treats what stands between it on its own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["key", "start", "ids", "tokens", "sequence", "offset"]

    def batch_of(keys: pa.Array, row: list[int], start: list[int], ids: list[bytes], tokens: list[int], sequence: list[int], offset: list[int]) -> pa.RecordBatch:
        columns = [pa.array(start, pa.int64()), pa.array(ids, pa.binary()), *(pa.array(x, pa.int64()) for x in (tokens, sequence, offset))]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(row, pa.int64())), *columns], names)

    def pack_rest(keys: list[pa.Array], rest: list[tuple[int, bytes, int]], sequence: int) -> pa.RecordBatch:
        piece, first, place = fill_windows(np.array([len(ids) // 4 for _, ids, _ in rest]), window)
        last = np.array([len(ids) // 4 for _, ids, _ in rest])[piece]
        # A piece ends where its next part starts.
        order = np.lexsort((first, piece))
        same = piece[order][1:] == piece[order][:-1]
        last[order[:-1][same]] = first[order[1:][same]]
        order = np.lexsort((first, piece, place))
        piece, first, last, place = piece[order], first[order], last[order], place[order]
        length = last - first
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(place, place)]
        parts = [(rest[p][0] + a, rest[p][1][4 * a : 4 * b], rest[p][2]) for p, a, b in zip(piece.tolist(), first.tolist(), last.tolist(), strict=True)]
        return batch_of(pa.concat_arrays(keys), piece.tolist(), *(list(x) for x in zip(*parts, strict=True)), (sequence + place).tolist(), offset.tolist())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        rest: list[tuple[int, bytes, int]] = []
        held = 0
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                full = []
                found, first = encoder.encode(texts)
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    ids = found[a:b].astype("<u4").tobytes() + end
                    tokens = len(ids) // 4
                    whole = tokens - tokens % window
                    for a in range(0, whole, window):
                        full.append((i, a, ids[4 * a : 4 * (a + window)], tokens, sequence, 0))
                        sequence += 1
                    if tokens > whole:
                        keys.append(batch.column(0).slice(row + i, 1))
                        rest.append((whole, ids[4 * whole :], tokens))
                        held += tokens - whole
                if full:
                    yield batch_of(batch.column(0).slice(row, len(texts)), *(list(x) for x in zip(*full, strict=True)))
                if held >= GROUP_TOKENS:
                    yield pack_rest(keys, rest, sequence)
                    sequence += -(-held // window)
                    keys, rest, held = [], [], 0
        if rest:
            yield pack_rest(keys, rest, sequence)

    return rows.mapInArrow(pack, f"key {rows.schema['key'].dataType.simpleString()}, start long, ids binary, tokens long, sequence long, offset long")
