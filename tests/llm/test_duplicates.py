"""Near-duplicate and repeat operators against plain-Python versions."""

import random
from collections import defaultdict

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipewatch.llm import jaccard as jaccard_module
from pipewatch.llm import queries
from pipewatch.llm.blocks import Scratch, link_in_parts
from pipewatch.llm.components import connected
from pipewatch.llm.embeddings import link_embeddings
from pipewatch.llm.jaccard import Similarity, jaccard_join
from pipewatch.llm.substrings import deep_suffixes, remove_repeats


def made_up_docs(seed=3, n=160):
    """Invented texts: copies, near copies, shared passages, short and odd ones."""
    rnd = random.Random(seed)
    words = ["w%d" % i for i in range(400)] + ["Ä", "ß", "x\x00y", " ", "É"]
    passage = [rnd.choice(words) for _ in range(40)]
    texts = [None, "", "  \n\t ", "a", "A", "a b", "B\x0ba", "a b c", "the " * 60, "the " * 61]
    while len(texts) < n:
        own = [rnd.choice(words) for _ in range(rnd.choice([5, 14, 30, 90, 300]))]
        if rnd.random() < 0.3:
            own[3:3] = passage[rnd.randrange(20) :]
        texts.append(" ".join(own))
        for _ in range(rnd.randrange(4)):
            near = own[:]
            for _ in range(rnd.randrange(1 + len(own) // 25)):
                near[rnd.randrange(len(near))] = rnd.choice(words)
            texts.append(rnd.choice([" ", "\n"]).join(near))
    rnd.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = made_up_docs()
    # Columns named like the operators' own must not get in the way.
    return rows, spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).withColumn("block", F.lit(1)).withColumn("codes", F.lit(2))


@pytest.mark.parametrize("block_bytes", [2_000, 16 << 20])
def test_repeats(docs, monkeypatch, block_bytes):
    rows, frame = docs
    monkeypatch.setattr("pipewatch.llm.substrings.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("pipewatch.llm.blocks.GROUP_BYTES", block_bytes)
    found = {r["key"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in remove_repeats(frame, window=13).collect()}
    assert found == plain.repeats(rows, 13)


def test_deep_suffixes():
    """Short made-up texts over few words, so that nodes of all depths occur."""
    random = np.random.default_rng(5)
    texts = [random.integers(0, 3, n).tolist() for n in (0, 3, 4, 30, 60, 60)]
    words = np.array([w for t in texts for w in t])
    starts = [(d, i) for d, t in enumerate(texts) for i in range(len(t) - 3)]
    first = np.cumsum([0, *map(len, texts)])
    at, doc = np.array([first[d] + i for d, i in starts]), np.array([d for d, _ in starts])
    below = defaultdict(set)
    for d, i in starts:
        below[tuple(texts[d][i : i + 4])].add((d, int(first[d] + i)))
    found = defaultdict(set)
    for a, d, n in zip(*deep_suffixes(words, at, doc, 4), strict=True):
        found[n].add((int(d), int(a)))
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in below.values() if len({d for d, _ in x}) > 1)


def test_repeats_keep_untouched_texts_as_they_are(spark):
    twice = " ".join("w%d" % i for i in range(20))
    rows = [(1, twice), (2, f"start  {twice}\nend"), (3, "a  b\n"), (4, None), (4, twice), (None, twice)]
    kept = sorted(((r["key"], r["kept"], r["n_removed"]) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    # The null key counts as the smallest, so its text is the first.
    assert kept == sorted([(1, "", 20), (2, "start  end", 20), (3, "a  b\n", 0), (4, None, 0), (4, "", 20), (None, twice, 0)], key=str)


@pytest.mark.parametrize(("size", "percent", "block_bytes", "part_sets"), [(3, 90, 2_000, 2000), (5, 80, 16 << 20, 2000), (3, 90, 4_000, 3)])
def test_jaccard_join(docs, monkeypatch, size, percent, block_bytes, part_sets):
    rows, frame = docs
    monkeypatch.setattr(jaccard_module, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(jaccard_module, "PART_SETS", part_sets)
    found = {r["key"]: (r["n_grams"], r["n_links"], r["component"]) for r in jaccard_join(frame, like=Similarity(size, percent)).collect()}
    assert found == plain.jaccard(rows, size, percent)


def test_queries_on_tables_with_odd_rows(spark, odd):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    near = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_documents(spark, odd).collect()}
    assert near == {k: (n, c) for k, (n, _, c) in plain.jaccard(rows, 3, 90).items()}
    left = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.repeated_passages(spark, odd).collect()}
    assert left == plain.repeats(rows, 13)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    assert jaccard_join(empty).count() == 0
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_connected_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200)] + [(5, 4), (139, 101)]
    found = {r["node"]: r["label"] for r in connected(spark.createDataFrame(links, "a long, b long"), Scratch(spark)).collect()}
    assert set(found) == {*range(61), *range(100, 140)}
    assert len({found[k] for k in range(61)}) == len({found[k] for k in range(100, 140)}) == 1
    assert found[0] != found[100]


@pytest.mark.parametrize("part", [10, 8192])
def test_embeddings(spark, monkeypatch, part):
    monkeypatch.setattr("pipewatch.llm.embeddings.PART_VECTORS", part)
    monkeypatch.setattr("pipewatch.llm.embeddings.TILE", 16)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    near = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0.1, 0.15, 0.2, 0.25)]
    vectors = [(x * rng.uniform(0.1, 9)).astype(np.float32).tolist() for x in [*near, *rng.standard_normal((40, 16))]]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, None, [], [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate(vectors))[::-1]
    usable = {k: np.array(v, dtype=float) for k, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = [(a, b) for a, x in usable.items() for b, y in usable.items() if a < b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95]
    group = plain.components(range(len(vectors)), links)
    found = {r["key"]: (r["n_links"], r["component"]) for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert len(links) > 30
    assert found == {k: (sum(k in pair for pair in links), group[k]) for k, _ in rows}


def test_embeddings_that_share_a_key_or_have_none(spark):
    axes = np.eye(8)
    near = axes[0] + 0.1 * axes[1]
    rows = [(7, axes[0]), (7, axes[2]), (7, axes[3]), (None, axes[4]), (9, near), (None, near), (None, axes[5])]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in rows], "vec_id long, embedding array<double>")
    found = sorted(((r["key"], r["n_links"], r["component"]) for r in link_embeddings(frame).collect()), key=str)
    assert found == sorted([(7, 2, 7), (7, 0, 7), (7, 0, 7), (None, 0, None), (9, 2, 7), (None, 2, 7), (None, 0, None)], key=str)


def test_repeated_rows_link_once(spark):
    words = ["w%d" % i for i in range(60)]
    one, near = " ".join(words), " ".join([*words, "more"])
    rows = [(1, one)] * 4 + [(2, near), (None, near + " words"), (3, "other " * 9)]
    found = sorted(((r["key"], r["n_links"], r["component"]) for r in jaccard_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == sorted([(1, 5, 1)] * 4 + [(2, 5, 1), (None, 5, 1), (3, 0, 3)], key=str)


def test_rows_of_large_families_are_shuffled_once(spark, monkeypatch):
    """Every two parts of a family meet, without a copy of a row for each part that it meets."""
    sent = []
    real = Scratch.saved
    monkeypatch.setattr(Scratch, "saved", lambda self, df: sent.append(real(self, df)) or sent[-1])
    rows = spark.range(60).select(F.lit(1).alias("family"), F.lit(12).alias("parts"), (F.col("id") % 12).cast("int").alias("part"), "id")

    def link(table, side):
        ids = table["id"].to_numpy()
        others = np.full(len(ids), len(ids) - 1) if side is None else np.bincount(side)[1 - side]
        return pa.table({"node": ids, "links": others.astype(np.int64), "root": np.full(len(ids), ids.min())})

    links = link_in_parts(rows, "family", link, Scratch(spark)).groupBy("node").agg(F.sum("links").alias("n")).collect()
    assert {r["node"]: r["n"] for r in links} == dict.fromkeys(range(60), 59)
    assert sent[0].where("held is not null").agg(F.sum(F.size("held"))).head()[0] == 60


def test_two_parts_reach_their_task_in_small_batches(spark):
    rows = spark.range(1500).select(F.lit(1).alias("family"), F.lit(3).alias("parts"), (F.col("id") % 3).cast("int").alias("part"), "id")

    def link(table, side):
        """Gives the rows of the largest batch as the number of links."""
        ids = table["id"].to_numpy()
        largest = 0 if side is None else max(len(chunk) for chunk in table["id"].chunks)
        assert side is None or ([*np.bincount(side)] == [500, 500] and len({*zip(side, ids % 3)}) == 2)
        return pa.table({"node": ids, "links": np.full(len(ids), largest), "root": ids})

    found = link_in_parts(rows, "family", link, Scratch(spark)).where("links > 0")
    assert found.count() == 3000
    assert found.agg(F.max("links")).head()[0] <= 256


def test_vectors_are_saved_once(spark, monkeypatch):
    """Also where many parts of them are compared with each other."""
    monkeypatch.setattr("pipewatch.llm.embeddings.PART_VECTORS", 5)
    held, real = [], Scratch.saved

    def saved(self, df):
        table = real(self, df)
        if "held" in table.columns:
            held.append(table.agg(F.sum(F.size("held"))).head()[0])
        return table

    monkeypatch.setattr(Scratch, "saved", saved)
    vectors = np.random.default_rng(2).standard_normal((60, 8)).tolist()
    link_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert held == [60]
