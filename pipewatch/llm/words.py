"""Words of whole Arrow text columns as NumPy arrays: spans, 64-bit hashes and hashes of word runs.

The arrays of one slice of texts are a few dozen times as large as a word is long, so callers walk
a batch with `slices`, which cuts it by bytes and never inside a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = _U(0xD6E8FEB86659FD93)
#: One random number per byte value, so that words of equal letters in another order differ.
_BYTE_CODE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Alphabet(NamedTuple):
    """For each byte value: whether it belongs to a word, and what it is read as."""

    inside: np.ndarray
    read_as: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """Every byte but `separators`, which are read as a blank, makes words; `lower` reads A-Z as a-z."""
    inside, read_as = np.ones(256, dtype=bool), np.arange(256, dtype=np.uint8)
    inside[list(separators)] = False
    read_as[list(separators)] = 32
    if lower:
        read_as[65:91] += 32
    return Alphabet(inside, read_as)


_BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Words between ASCII blanks, unchanged.
BLANK_SEPARATED = alphabet(_BLANKS, lower=False)
#: The same, with A-Z in lower case.
BLANK_SEPARATED_LOWER = alphabet(_BLANKS, lower=True)
#: ASCII letters in lower case, ASCII digits, and everything beyond ASCII.
LETTERS_AND_DIGITS = alphabet(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True
)
#: ASCII letters in lower case, and everything beyond ASCII.
LETTERS = alphabet(bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others; one-to-one."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64; kept, as slices are of similar size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """The words of several texts, one after the other.

    Word i is `data[start[i]:end[i]]`; text d holds the words `first[d]` up to `first[d + 1]`.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * _power_table(_BASE, n), out=sums[1:])
        own = (sums[self.end] - sums[self.start]) * _power_table(_BASE_INVERSE, n + 1)[self.start]
        return mix(own + (self.end - self.start).astype(np.uint64))

    def heads(self, size: int) -> Words:
        """The same words, cut after `size` bytes."""
        return Words(self.data, self.start, np.minimum(self.end, self.start + size), self.first)

    def whole_runs(self, size: int) -> np.ndarray:
        """Whether a run of `size` words that starts at each word ends inside the same text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start)) >= size


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on; the last `size` - 1 entries mean nothing."""
    out = hashes.copy()
    for k in range(1, size):
        out *= _STEP
        out[: max(0, len(out) - k)] += hashes[k:]
    return mix(out)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cuts a column between texts into pieces of about `most` bytes; gives each piece's first row."""
    offsets = text_buffer(texts)[1]
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, texts.slice(row, to - row)
        row = to


def split_words(texts: pa.Array, letters: Alphabet = BLANK_SEPARATED) -> Words:
    """The words of every text; a word never spans two texts."""
    raw, offsets = text_buffer(texts)
    inside, data = letters.inside[raw], letters.read_as[raw]
    # Row bounds break words; bounds of empty texts at the very end have no byte to mark.
    bounds = offsets[offsets < len(raw)]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[bounds] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that `Words.hashes` gives for these words; each must be one word."""
    found = split_words(pa.array(words, pa.large_string()))
    if len(found.start) != len(words):
        raise ValueError("each text must hold one word")
    return found.hashes()


class HashIndex:
    """Looks up many 64-bit hashes in a fixed set of them.

    A table of the hashes' top bits turns away nearly all others before the binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self._shift = _U(64 - max(12, int(len(self.keys)).bit_length() + 5))
        self._seen = np.zeros(1 << (64 - int(self._shift)), dtype=bool)
        self._seen[self.keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where `hashes` holds keys, and the number of the key at each of these places."""
        at = np.flatnonzero(self._seen[hashes >> self._shift])
        if not len(self.keys):
            return at[:0], at[:0]
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        right = self.keys[key] == hashes[at]
        return at[right], key[right]
