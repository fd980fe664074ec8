"""Compares the vocabularies of sources: which ones differ most, and by which terms.

Each slice of texts gets a pointer to the start of every term in its Arrow buffer. The pointers are
sorted by what they point at, seven bytes at a time: a multikey quicksort whose digits are words of
the machine, with the number of bytes left in the last byte. Equal terms then stand in runs, and a run gives the term's documents and occurrences
in each source. Only these counts leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.llm.blocks import Scratch
from pipewatch.llm.words import LETTERS, Words, slices, split_words

#: A language keeps the terms that at least so many of its documents hold.
LEAST_DOCS = 30
#: Terms listed for each source.
TOP_TERMS = 50
#: Bytes of text that are sorted at once.
SORTED_BYTES = 4 << 20
#: Counts (terms by sources) that one task compares at once.
CELLS = 1 << 20

#: Keeps the first 0 to 7 bytes of a big-endian number.
_KEEP = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(8)], dtype=np.uint64)


def sorted_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers in byte order, and whether each one differs from the one before."""
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([words.data, np.zeros(8, np.uint8)]), 8)
    order = np.arange(len(words.start))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    at, depth = order.copy(), 0  # places in the order that are not sorted to the end yet
    while len(at):
        start = words.start[order[at]] + depth
        left = words.end[order[at]] - start
        digit = windows[start].view(">u8").ravel().astype(np.uint64) & _KEEP[np.minimum(left, 7)]
        digit |= np.minimum(left, 8).astype(np.uint64)
        run = np.cumsum(new)[at]
        by_digit = np.lexsort((digit, run)) if depth else np.argsort(digit)
        order[at] = order[at][by_digit]
        digit, left = digit[by_digit], left[by_digit]
        same_run = np.zeros(len(at), dtype=bool)
        same_run[1:] = run[1:] == run[:-1]
        new[at[1:]] |= same_run[1:] & (digit[1:] != digit[:-1])
        # Only words that go on, in runs of several, need another digit.
        inside = ~new[at]
        inside[:-1] |= inside[1:] & same_run[1:]
        at, depth = at[inside & (left > 7)], depth + 7
    return order, new


def _term_counts(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, and for each term and group: the term's number, the group, documents and occurrences."""
    words = split_words(texts, LETTERS)
    order, new = sorted_terms(words)
    data = words.data.tobytes()
    firsts = order[new]
    terms = pa.array([data[a:b] for a, b in zip(words.start[firsts].tolist(), words.end[firsts].tolist(), strict=True)], pa.binary()).cast(pa.string())
    in_doc, n = np.unique((np.cumsum(new) - 1) * len(texts) + words.text_of()[order], return_counts=True)
    n_groups = int(group.max(initial=0)) + 1
    code = in_doc // len(texts) * n_groups + group[in_doc % len(texts)]
    codes, place = np.unique(code, return_inverse=True)
    counts = np.stack([np.bincount(place), np.bincount(place, weights=n)]).astype(np.int64) if len(codes) else np.zeros((2, 0), np.int64)
    return terms, codes // n_groups, codes % n_groups, counts


def shares(count: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 5) / (total + 5 * n_terms)), digit by digit, so that nothing overflows."""
    rest, base = count + 5, total + 5 * n_terms
    out = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, base)
        out = out * 1000 + digits
    return out + 1


def compare_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart: lang, source, part, item, value and rank.

    Terms are runs of letters, A-Z in lower case; a language keeps those in at least `least_docs` of
    its documents. A source gives each kept term a smoothed share in billionths, and so does the
    language as a whole. Part `pair` has a row for each other source: the summed differences of all
    shares. Part `term` has the `top` terms whose share is most above the language's. Equal values are
    ranked by item in byte order. Null languages, sources and texts count as ''. Repeated rows are
    documents of their own. A language that keeps no term has differences of 0.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(2), SORTED_BYTES):
                pairs = pa.table({"lang": batch.column(0).slice(row, len(texts)), "source": batch.column(1).slice(row, len(texts)), "row": np.arange(len(texts))})
                groups = pairs.group_by(["lang", "source"]).aggregate([("row", "list")])
                group = np.empty(len(texts), dtype=np.int64)
                group[pc.list_flatten(groups["row_list"]).to_numpy()] = pc.list_parent_indices(groups["row_list"]).to_numpy()
                terms, term, own, (n_docs, n) = _term_counts(texts, group)
                # A row without a term tells that the source exists.
                all_groups = np.arange(len(groups))
                zeros = np.zeros(len(groups), np.int64)
                own, n_docs, n = (np.concatenate(x) for x in ((all_groups, own), (zeros, n_docs), (zeros, n)))
                names = pa.concat_arrays([pa.array([""] * len(groups), pa.string()), terms.take(pa.array(term))])
                sides = [groups[c].combine_chunks().take(pa.array(own)) for c in ("lang", "source")]
                yield pa.RecordBatch.from_arrays([*sides, names, pa.array(n_docs), pa.array(n)], ["lang", "source", "term", "docs", "n"])

    found = rows.mapInArrow(count, "lang string, source string, term string, docs long, n long")
    by_source = found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = scratch.saved(by_term.where((F.col("docs") >= least_docs) | (F.col("term") == "")))

    n_terms = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("n_terms"))
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total")).join(n_terms, "lang")
    totals = scratch.saved(totals)
    cells = totals.groupBy("lang").agg((F.count(F.lit(1)) * F.max("n_terms")).alias("cells")).agg(F.max("cells")).head()[0] or 0
    n_blocks = -(-cells // CELLS) or 1
    # Each block of terms meets all sources of its language.
    blocks = kept.where("term != ''").withColumn("block", F.pmod(F.xxhash64("term"), F.lit(n_blocks)).cast("int"))
    everywhere = totals.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def compare(_: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
        counts, groups = counts.sort_by("term"), groups.sort_by("source")
        sources, total, n_kept = groups["source"].combine_chunks(), groups["total"].to_numpy(), groups["n_terms"][0].as_py()
        cell = pc.list_flatten(counts["counts"]).combine_chunks() if len(counts) else None
        table = np.zeros((len(counts), len(sources)), dtype=np.int64)
        if cell is not None:
            table[pc.list_parent_indices(counts["counts"]).to_numpy(), pc.index_in(cell.field("source"), sources).to_numpy()] = cell.field("n").to_numpy()
        share = shares(table, total, n_kept)
        out = []
        for a in range(len(sources)):
            apart = np.abs(share - share[:, a : a + 1]).sum(axis=0)
            others = np.flatnonzero(np.arange(len(sources)) != a)
            out.append((a, "pair", sources.take(pa.array(others)), apart[others]))
        above = share - shares(table.sum(axis=1), total.sum(), n_kept)[:, None]
        above[table == 0] = 0
        for a in range(len(sources)):
            best = np.argsort(-above[:, a], kind="stable")[:top]
            best = best[above[best, a] > 0]
            out.append((a, "term", counts["term"].combine_chunks().take(pa.array(best)), above[best, a]))
        size = [len(x[3]) for x in out]
        return pa.table({
            "lang": pa.array([groups["lang"][0].as_py()] * sum(size), pa.string()),
            "source": sources.take(pa.array(np.repeat([x[0] for x in out], size).astype(np.int64))),
            "part": pa.array(np.repeat([x[1] for x in out], size).tolist(), pa.string()),
            "item": pa.concat_arrays([x[2] for x in out]),
            "value": np.concatenate([x[3] for x in out]),
        })

    compared = blocks.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(compare, "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return scratch.finish(summed.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top)))
