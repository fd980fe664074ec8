"""Exact Jaccard join of documents by the sets of their word n-grams.

Candidates: a set's hashes, in order, are cut by position into more blocks than two similar sets can
differ in, so that similar sets agree in a whole block. Sets of similar size that share blocks make
a family, and families are joined inside tasks. There, an index lists the sets of each n-gram by size. The first
set's overlaps with all others are counted from the lists; the next, similar set's are derived from
them by following only the n-grams in which the two differ. Their lists are read whole, as the next
counts build on these; of the counts, only those of sets whose size allows a link are looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.blocks import BLOCK_BYTES, Scratch, link_in_parts, pack, shared_codes, text_bytes, then_release, unpack, with_shared_codes
from pipewatch.llm.components import connected, group_summary
from pipewatch.llm.words import BLANK_SEPARATED_LOWER, mix, run_hashes, slices, split_words

#: Sets that are compared at once; larger families are split, and each pair of parts is compared.
PART_SETS = 2000
#: N-grams whose block codes are worked out at once; a larger set is worked out alone.
CODED_GRAMS = 1 << 17

_U = np.uint64
#: The bits of a code that blocks of documents tell each other. Codes that agree in these by chance only cost space.
SENT_BITS = _U(0xFFFFFFFFFFFF0000)


@dataclass(frozen=True)
class Similarity:
    """Links need 100 * intersection >= percent * union, over n-grams of `size` words."""

    size: int = 5
    percent: int = 80

    def levels(self, most: int) -> np.ndarray:
        """Smallest set size of each level. Linked sets are of one level or of neighbouring ones."""
        firsts = [1]
        while firsts[-1] <= most:
            firsts.append(100 * firsts[-1] // self.percent + 1)
        return np.array(firsts)

    def level_of(self, sizes: np.ndarray) -> np.ndarray:
        """The level of each set size; -1 for empty sets."""
        return np.searchsorted(self.levels(int(sizes.max(initial=1))), sizes, side="right") - 1


@dataclass
class Sets:
    """The n-gram sets of several texts: set d is `grams[first[d]:first[d + 1]]`, in ascending order."""

    grams: np.ndarray
    first: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """A number for each set, equal for equal sets; 0 for an empty one."""
        sums = np.concatenate([[_U(0)], np.cumsum(mix(self.grams ^ _U(0x5851F42D4C957F2D)), dtype=np.uint64)])
        n = np.diff(self.first)
        return np.where(n > 0, mix(sums[self.first[1:]] - sums[self.first[:-1]] + n.astype(np.uint64)), _U(0))


def ngram_sets(texts: pa.Array, size: int) -> Sets:
    """Distinct runs of `size` words, A-Z in lower case. Fewer words make one run; none, an empty set."""
    found, counts = [np.zeros(0, np.uint64)], []
    for _, part in slices(texts):
        words = split_words(part, BLANK_SEPARATED_LOWER)
        hashes = words.hashes()
        grams = run_hashes(hashes, size)
        kept = words.whole_runs(size)
        for doc in np.flatnonzero((words.counts > 0) & (words.counts < size)).tolist():
            a, b = int(words.first[doc]), int(words.first[doc + 1])
            kept[a] = True
            grams[a] = run_hashes(hashes[a:b], b - a)[0] + _U(b - a)
        ends = np.concatenate([[0], np.cumsum(kept)])[words.first]
        grams = grams[kept]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            grams[a:b].sort()
        new = np.ones(len(grams), dtype=bool)
        new[1:] = grams[1:] != grams[:-1]
        new[ends[:-1][ends[:-1] < len(grams)]] = True
        found.append(grams[new])
        counts.append(np.diff(np.concatenate([[0], np.cumsum(new)])[ends]))
    n = np.concatenate([*counts, np.zeros(0, np.int64)])
    return Sets(np.concatenate(found), np.concatenate([[0], np.cumsum(n)]).astype(np.int64))


def block_codes(sets: Sets, like: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the position blocks of each set, the number of the set, and the level they are for.

    A set has codes for its own level, where it meets sets of this level and the next, and for the
    one below.

    Sets of a level with at most n n-grams in the smaller one differ in `differ` at most. They are
    cut into more blocks than that, and `spare` more, so that one block is equal and not empty
    unless more than `spare` blocks are empty; only then empty blocks get codes too.
    """
    codes, owners, levels = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    row, n = 0, len(sets.first) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(sets.first, sets.first[row] + CODED_GRAMS, side="right")) - 1)
        a, b = sets.first[row], sets.first[to]
        code, owner, level = _block_codes(Sets(sets.grams[a:b], sets.first[row : to + 1] - a), like)
        codes.append(code)
        owners.append((owner + row).astype(np.int32))
        levels.append(level.astype(np.int32))
        row = to
    return np.concatenate(codes), np.concatenate(owners), np.concatenate(levels)


def _block_codes(sets: Sets, like: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`block_codes` of a few sets."""
    sizes = np.diff(sets.first)
    firsts = like.levels(int(sizes.max(initial=1)))
    level = like.level_of(sizes)
    codes, owners, levels = [], [], []
    for down in (0, 1):
        own = level - down
        rows = np.flatnonzero((sizes > 0) & (own >= 0))
        differ = (100 - like.percent) * (firsts[np.minimum(own[rows] + 1, len(firsts) - 1)] - 1) // like.percent
        spare = 1 + differ // 16
        n_blocks = np.zeros(len(sizes), dtype=np.uint64)
        n_blocks[rows] = differ + 1 + spare
        per_gram = np.repeat(n_blocks, sizes)
        used = per_gram > 0
        doc = np.repeat(np.arange(len(sizes)), sizes)[used]
        grams = sets.grams[used]
        block = ((grams >> _U(32)) * per_gram[used]) >> _U(32)
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (block[1:] != block[:-1]) | (doc[1:] != doc[:-1])
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        where = (own[doc[starts]].astype(np.uint64) << _U(32)) | block[starts]
        codes.append(mix(np.add.reduceat(mix(grams ^ _U(0x2545F4914F6CDD1D)), starts) + mix(where + _U(1))))
        owners.append(doc[starts])
        levels.append(own[doc[starts]])
        filled = np.bincount(doc[starts], minlength=len(sizes))
        for d in rows[n_blocks[rows].astype(np.int64) - filled[rows] > spare].tolist():
            empty = np.setdiff1d(np.arange(int(n_blocks[d]), dtype=np.uint64), block[starts][doc[starts] == d])
            codes.append(mix(mix((_U(own[d]) << _U(32)) | empty) + _U(7)))
            owners.append(np.full(len(empty), d))
            levels.append(np.full(len(empty), own[d]))
    none = np.zeros(0, np.int64)
    return np.concatenate([*codes, none.view(np.uint64)]), np.concatenate([*owners, none]), np.concatenate([*levels, none])


def join_sets(sets: list[np.ndarray], weights: np.ndarray, percent: int, home: np.ndarray, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links among sets: the weight of each one's partners, and each one's group as its smallest member.

    Two sets are compared if one of them is `home`, and with `part` only if their parts differ.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    by_size = np.argsort(sizes, kind="stable")
    sizes = sizes[by_size]
    _, gram = np.unique(np.concatenate([sets[k] for k in by_size]), return_inverse=True)
    ends = np.cumsum(sizes)
    # The list of each n-gram: places, in order of size, of the sets that hold it.
    order = np.argsort(gram, kind="stable")
    lists = np.repeat(np.arange(n), sizes)[order]
    begin = np.searchsorted(gram[order], np.arange(gram.max(initial=-1) + 2))
    own = [gram[e - s : e] for e, s in zip(ends, sizes, strict=True)]

    def count(grams: np.ndarray) -> np.ndarray:
        length = begin[grams + 1] - begin[grams]
        at = np.repeat(begin[grams] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(lists[at], minlength=n)

    # Similar sets follow each other when sorted by their first n-grams, which are as good as random ones.
    sequence = sorted(range(n), key=lambda k: (int(own[k].min()), int(sizes[k])))
    links, label = np.zeros(n, dtype=np.int64), np.arange(n)
    weight = weights[by_size]
    home, side = home[by_size], None if part is None else part[by_size]
    before, common = own[0][:0], np.zeros(n, dtype=np.int64)
    for k in sequence:
        lost, won = np.setdiff1d(before, own[k], assume_unique=True), np.setdiff1d(own[k], before, assume_unique=True)
        common = common + count(won) - count(lost) if len(lost) + len(won) < len(own[k]) else count(own[k])
        before = own[k]
        low, high = np.searchsorted(sizes * 100, percent * sizes[k]), np.searchsorted(sizes * percent, 100 * sizes[k], side="right")
        both = common[low:high]
        near = low + np.flatnonzero(100 * both >= percent * (sizes[low:high] + sizes[k] - both))
        near = near[home[near] | home[k]]
        near = near[near != k] if side is None else near[side[near] != side[k]]
        if len(near):
            links[k] = weight[near].sum()
            joined = np.unique(np.append(label[near], label[k]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    out_links, out_label = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    out_links[by_size], out_label[by_size] = links, by_size[label]
    return out_links, out_label


def jaccard_join(docs: DataFrame, key: str = "doc_id", text: str = "text", like: Similarity = Similarity()) -> DataFrame:
    """One row per document: key, n_grams (its set's size), n_links (other documents linked to it) and component.

    `component` is the smallest key that links lead to, the document's own included. Null and empty
    texts, and blanks only, make empty sets, which link with nothing. Keys must be orderable and
    distinct; rows that repeat a key count as documents of their own.
    """
    scratch = Scratch(docs.sparkSession)
    size = text_bytes(docs, text)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    n_blocks = max(1, -(-size // BLOCK_BYTES))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(n_blocks)).cast("int"))

    def sets_of(table: pa.Table) -> Sets:
        return ngram_sets(pa.concat_arrays(table["text"].chunks), like.size) if len(table) else Sets(np.zeros(0, np.uint64), np.zeros(1, np.int64))

    def describe(table: pa.Table, known: np.ndarray) -> pa.Table:
        sets = sets_of(table)
        codes, owner, level = block_codes(sets, like)
        prints = sets.fingerprints()
        # Codes of two different sets in this block of documents count as well as those that other blocks share.
        order = np.lexsort((prints[owner], codes))
        codes, owner, level = codes[order], owner[order], level[order]
        here = np.zeros(len(codes), dtype=bool)
        here[1:] = (codes[1:] == codes[:-1]) & (prints[owner[1:]] != prints[owner[:-1]])
        own_codes = np.unique(codes[here])
        # Of equal sets in this block, the first one speaks for all.
        first = np.zeros(len(table), dtype=bool)
        first[np.unique(prints, return_index=True)[1]] = True
        kept = first[owner] & (np.isin(codes & SENT_BITS, known) | np.isin(codes, own_codes))
        by_owner = np.argsort(owner[kept], kind="stable")
        shared_by = pa.StructArray.from_arrays([pa.array(level[kept][by_owner], pa.int32()), pa.array(codes[kept][by_owner].view(np.int64))], ["level", "code"])
        cut = np.searchsorted(owner[kept][by_owner], np.arange(len(table) + 1)).astype(np.int32)
        grams = [pack(sets.grams[a:b]) if c > 0 else None for a, b, c in zip(sets.first[:-1], sets.first[1:], np.diff(cut), strict=True)]
        return pa.table({
            "key": table["key"],
            "n_grams": np.diff(sets.first),
            "own_level": pa.array(like.level_of(np.diff(sets.first)), pa.int32()),
            "print": prints.view(np.int64),
            "codes": pa.ListArray.from_arrays(pa.array(cut), shared_by),
            "grams": pa.array(grams, pa.binary()),
        })

    shared = shared_codes(blocks, lambda table: block_codes(sets_of(table), like)[0] & SENT_BITS, size // 20, earlier=False)
    key_type = rows.schema["key"].dataType.simpleString()
    described = scratch.saved(with_shared_codes(blocks, shared, describe, f"key {key_type}, n_grams long, own_level int, print long, codes array<struct<level:int,code:long>>, grams binary"))

    # Equal sets are one set from here on; families join the sets that share a code of one level.
    entries = described.where("grams is not null").select("print", "own_level", F.inline("codes")).distinct().withColumn("member", F.xxhash64("print", "level"))
    centres = entries.groupBy("code").agg(F.min("member").alias("centre"), F.max("member").alias("last")).where("centre < last").select("code", "centre")
    families = connected(entries.join(centres, "code").select(F.col("member").alias("a"), F.col("centre").alias("b")), scratch)
    copies = described.where("n_grams > 0").groupBy("print").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"))
    named = entries.groupBy("member").agg(F.first("print").alias("print"), F.first("level").alias("level"), F.first(F.expr("level = own_level")).alias("at_home"))
    in_family = named.join(families.select(F.col("node").alias("member"), F.col("label").alias("family")), "member").join(copies.select("print", "copies"), "print")
    # Sets that are all of the next level are compared in the family of that level.
    sizes = in_family.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / PART_SETS).cast("int").alias("parts"), F.max("at_home").alias("compares")).where("compares")
    placed = in_family.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("print"), "parts").cast("int"))
    tasks = placed.groupBy("print").agg(F.collect_list(F.struct("family", "parts", "part", "level", "copies")).alias("tasks"))
    whole = described.where("grams is not null").select("print", "grams").dropDuplicates(["print"])
    members = whole.join(tasks, "print").select("print", "grams", F.inline("tasks"))

    def link(table: pa.Table, part: np.ndarray | None) -> pa.Table:
        sets = [unpack(x.as_py()) for x in table["grams"]]
        prints = table["print"].to_numpy()
        home = like.level_of(np.array([len(s) for s in sets])) == table["level"].to_numpy()
        links, label = join_sets(sets, table["copies"].to_numpy(), like.percent, home, part)
        found = links > 0
        return pa.table({"node": prints[found], "links": links[found], "root": prints[label[found]]})

    linked = link_in_parts(members, "family", link, scratch)
    by_set = group_summary(copies.withColumnRenamed("print", "node"), linked, scratch).withColumnRenamed("node", "print")
    found = described.where("n_grams > 0").select("key", "n_grams", "print").join(by_set, "print").select("key", "n_grams", "n_links", "component")
    empty = described.where("n_grams = 0").select("key", "n_grams", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return scratch.finish(found.unionAll(empty))
