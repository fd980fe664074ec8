"""Removes passages that an earlier document already holds.

Every word starts a suffix of its document. Two documents share a passage of at least `window`
words where an inner node of the corpus's suffix tree lies so deep with suffixes of both below it.

Documents are dealt into blocks that fit in memory. Each block grows its own suffix tree from the
root: a prefix gets longer only while suffixes of several documents share it, so most branches end
after a few words. For passages that lie in different blocks, the blocks compare hashes of their
suffixes' first `window` words; sending the suffixes themselves would take many times the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.blocks import BLOCK_BYTES, range_block, shared_codes, text_bytes, with_shared_codes
from pipewatch.llm.words import HashIndex, run_hashes, slices, split_words

#: Words that a repeated passage has at least.
WINDOW = 13

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _prefixes(texts: pa.Array, window: int) -> np.ndarray:
    """Hashes of the first `window` words of every suffix that has so many."""
    codes = [np.zeros(0, np.uint64)]
    for _, part in slices(texts):
        words = split_words(part)
        codes.append(run_hashes(words.hashes(), window)[words.whole_runs(window)])
    return np.concatenate(codes)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table.schema.field(name).type)


def _ranks(keys: pa.Array) -> np.ndarray:
    """Each key's place among the distinct ones, nulls first; structs are ordered by their fields in turn."""
    if pa.types.is_struct(keys.type):
        fields = np.stack([_ranks(x) for x in keys.flatten()], axis=1)
        return np.unique(fields, axis=0, return_inverse=True)[1].reshape(-1).astype(np.int32)
    return pc.rank(keys, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int32)


def deep_suffixes(words: np.ndarray, at: np.ndarray, doc: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes below the nodes of a suffix tree at `depth` words that hold several documents.

    `words` numbers the words of all texts, `at` is where the suffixes start, each with `depth` words
    or more, and `doc` their documents. Returns `at`, `doc` and node, in order of nodes.
    """
    node, n_words = np.zeros(len(at), dtype=np.int64), int(words.max(initial=0)) + 1
    for level in range(depth):
        branch = node * n_words + words[at + level]
        order = np.argsort(branch)
        branch, at, doc = branch[order], at[order], doc[order]
        new = np.ones(len(at), dtype=bool)
        new[1:] = branch[1:] != branch[:-1]
        starts = np.flatnonzero(new)
        if not len(starts):
            break
        node = np.cumsum(new) - 1
        grows = (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))[node]
        at, doc, node = at[grows], doc[grows], node[grows]
    return at, doc, node


def _repeated(keys: pa.Array, texts: pa.Array, known: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words an earlier document covers, and words per text. `known`: prefixes that earlier blocks hold."""
    elsewhere = HashIndex(known)
    hashes, whole, counts, hits = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, part in slices(texts):
        words = split_words(part)
        own, inside = words.hashes(), words.whole_runs(window)
        found = elsewhere.find(run_hashes(own, window))[0]
        hits.append(found[inside[found]] + sum(map(len, hashes)))
        hashes.append(own)
        whole.append(inside)
        counts.append(words.counts)
    n_words = np.concatenate(counts)
    numbers = np.unique(np.concatenate(hashes), return_inverse=True)[1].astype(np.int32)
    del hashes
    at = np.flatnonzero(np.concatenate(whole)).astype(np.int32)
    doc = np.repeat(_ranks(keys), n_words)[at]
    at, doc, node = deep_suffixes(numbers, at, doc, window)
    # Below each node, all documents but the first repeat its passage.
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    if len(starts):
        first = np.repeat(np.minimum.reduceat(doc, starts), np.diff(np.append(starts, len(node))))
        hits.append(at[doc > first])
    hit = np.unique(np.concatenate(hits))
    edges = np.zeros(len(numbers) + 1, dtype=np.int32)
    edges[hit] += 1
    edges[hit + window] -= 1
    return np.cumsum(edges[:-1], dtype=np.int32) > 0, n_words


def _without(data: bytes, gone: np.ndarray) -> bytes:
    """The text less some of its words and the blanks after each; all others stay, but not at a new end."""
    starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    starts[0] = 0
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1)).tolist()
    left = b"".join([data[starts[a] : starts[b]] for a, b in zip(turns[::2], turns[1::2], strict=True)])
    return left.rstrip() if gone[-1] else left


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: key, n_words, n_removed, kept (the text less its repeats) and kept_sha256.

    Words stand between ASCII blanks. A word goes if a run of `window` words around it also starts in
    a document with a smaller key; that is judged on the texts as given. What stays keeps its blanks
    and line breaks in `kept`; the hash is of its words joined by single blanks. A null text has no words and stays null. Rows with equal keys do not count
    against each other, and null keys count as the smallest.
    """
    size = text_bytes(docs, text)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    blocks = rows.withColumn("block", range_block(rows, "key", max(1, -(-size // BLOCK_BYTES))).cast("int"))

    def codes_of(table: pa.Table) -> np.ndarray:
        return _prefixes(_column(table, "text"), window)

    def remove(table: pa.Table, known: np.ndarray) -> pa.Table:
        texts = _column(table, "text")
        gone, counts = _repeated(_column(table, "key"), texts, known, window)
        ends = np.cumsum(counts)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], ends])])
        kept, digests = [], []
        for row, value in enumerate(texts):
            data = (value.as_py() or "").encode()
            if removed[row]:
                data = _without(data, gone[ends[row] - counts[row] : ends[row]])
            kept.append(data.decode() if removed[row] else value.as_py())
            digests.append(hashlib.sha256(b" ".join(data.split())).hexdigest())
        return pa.table({"key": table["key"], "n_words": counts, "n_removed": removed, "kept": pa.array(kept, pa.string()), "kept_sha256": pa.array(digests, pa.string())})

    shared = shared_codes(blocks, codes_of, size // 6, earlier=True)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_removed long, kept string, kept_sha256 string"
    return with_shared_codes(blocks, shared, remove, schema)
