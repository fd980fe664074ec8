"""Packing, source comparison and ranked search against plain-Python versions."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from plain import lower
from tokenizers import Tokenizer

from pipewatch.llm import packing, queries, ranking
from pipewatch.llm.divergence import compare_sources, sorted_terms
from pipewatch.llm.packing import WordEncoder, difference, fill_windows, pack_documents
from pipewatch.llm.ranking import rank_documents
from pipewatch.llm.words import split_words


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def invented_docs(n=900, seed=5):
    """Made-up texts over few words, with repeated rows, nulls, empty texts and odd characters."""
    rnd = random.Random(seed)
    words = ["w" + chr(97 + i % 26) * (1 + i % 11) + chr(97 + i // 26) for i in range(300)] + ["Ä", "ß9", "İI", "don't", "x,", "!!", "it's.", "水の"]
    rows = [(i, rnd.choice([None, "en", "en", "de"]), rnd.choice(["web", "web", "Books", None]),
             rnd.choice([" ", "\n", "-"]).join(rnd.choices(words, weights=[1 / (1 + i) for i in range(len(words))], k=rnd.choice([1, 5, 40, 200])))) for i in range(n)]
    return rows + rows[:5] + [(n, "fr", "empty", None), (n + 1, "fr", "web", ""), (n + 2, "en", "new", "123 ..."), (n + 3, "en", "web", "long " * 30000)]


@pytest.fixture(scope="module")
def rows():
    return invented_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").selectExpr("*", "'x' as key", "1 as term", "2 as ids").repartition(3)


def test_words_are_encoded_like_whole_texts(tokenizer):
    texts = ["a\x0bb\x1cc\x1dd", "é ́x y\x85q", "ΑΣ ΑΣΑ 'S it's<|endoftext|>x <|ENDOFTEXT|>, <|endoftext|> <|endoftext|>. a|", "", "  ", " a\x01b \x01 c", "½. ²! Ⅷ, 三. é, »x«. a_b_ __ a' rock'n'roll' x's.", "x" * 5000, ""]
    plain = Tokenizer.from_str(tokenizer)
    encoder = WordEncoder(tokenizer)
    for _ in range(2):
        ids, first = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_differencing_deals_sizes_evenly():
    assert sorted(np.bincount(difference(np.array([8, 7, 6, 5, 4]), 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    rnd = np.random.default_rng(2)
    for n_parts in (1, 3, 40):
        sizes = rnd.integers(1, 1000, 600)
        sums = np.bincount(difference(sizes, n_parts), weights=sizes, minlength=n_parts)
        assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 30


@pytest.mark.parametrize("sizes", [[], [1], [100], [51] * 40, [1] * 999, [99, 99, 2], list(range(1, 100))])
def test_no_window_is_overfull_or_left_out(sizes):
    piece, first, window = fill_windows(np.array(sizes, dtype=np.int64), 100)
    ends = defaultdict(list)
    for p, a, w in sorted(zip(piece.tolist(), first.tolist(), window.tolist())):
        ends[p].append((a, w))
    filled = Counter()
    for p, parts in ends.items():
        assert parts[0][0] == 0
        for (a, w), b in zip(parts, [a for a, _ in parts[1:]] + [sizes[p]]):
            assert b > a
            filled[w] += b - a
    assert sum(filled.values()) == sum(sizes) and len(filled) == -(-sum(sizes) // 100) and max(filled.values(), default=0) <= 100


@pytest.mark.parametrize("group_tokens", [packing.GROUP_TOKENS, 5000])
def test_packed_documents_read_back(docs, rows, tokenizer, monkeypatch, group_tokens):
    monkeypatch.setattr(packing, "GROUP_TOKENS", group_tokens)
    pieces = pack_documents(docs, tokenizer, end_id=2, window=1000).collect()
    plain = Tokenizer.from_str(tokenizer)
    whole = Counter((k, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 2])) for k, _, _, t in rows)
    windows = defaultdict(list)
    for p in pieces:
        windows[p["sequence"]].append((p["offset"], len(p["ids"]) // 4))
    for parts in windows.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1] and length > 0
            ends.append(offset + length)
        assert ends[-1] <= 1000
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["key"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["tokens"]))
    for (key, ids), n in whole.items():
        # Each token of a document, and of its repeated rows, is in one piece.
        assert sorted(x for a, own, _ in by_doc[key] for x in enumerate(own, a)) == sorted(list(enumerate(ids)) * n)
        assert {t for _, _, t in by_doc[key]} == {len(ids)}
    if group_tokens == packing.GROUP_TOKENS:
        assert len(windows) * 1000 < 1.05 * sum(len(p["ids"]) // 4 for p in pieces)


def test_packing_query(spark, small, tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in queries.packed_windows(spark, small).collect():
        ids = [*plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())


def test_terms_are_sorted_whole():
    rnd = random.Random(1)
    terms = ["".join(rnd.choices("ab", k=rnd.choice([1, 7, 8, 9, 16, 17, 40]))) for _ in range(3000)] + ["é" * 9, "é" * 8]
    words = split_words(pa.array([" ".join(terms[:1000]), "", " ".join(terms[1000:])]))
    order, new = sorted_terms(words)
    ordered = sorted(terms, key=str.encode)
    assert [terms[i] for i in order] == ordered
    assert new.tolist() == [i == 0 or ordered[i] != ordered[i - 1] for i in range(len(ordered))]


def plain_divergence(rows, least):
    terms = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for _, lang, source, text in rows]
    out = []
    for lang in {x[0] for x in terms}:
        df = Counter(t for own, _, words in terms if own == lang for t in set(words))
        kept = [t for t, n in df.items() if n >= least]
        count = {s: Counter() for own, s, _ in terms if own == lang}
        for own, s, words in terms:
            if own == lang:
                count[s].update(t for t in words if df[t] >= least)
        whole = sum(count.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept))

        for s, own in count.items():
            pairs = [(-sum(abs(share(own, t) - share(c, t)) for t in kept), o.encode()) for o, c in count.items() if o != s]
            above = [(share(whole, t) - share(own, t), t.encode()) for t in kept if own[t] and share(own, t) > share(whole, t)]
            out += [(lang, s, part, t.decode(), -v, i) for part, x in (("pair", sorted(pairs)), ("term", sorted(above)[:50])) for i, (v, t) in enumerate(x, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_source_comparison(docs, rows, monkeypatch, cells):
    monkeypatch.setattr("pipewatch.llm.divergence.CELLS", cells)
    assert sorted(map(tuple, compare_sources(docs).collect())) == plain_divergence(rows, 30)
    assert compare_sources(docs.limit(0)).count() == 0


def plain_ranking(rows, items, top=10):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    docs = [(k, Counter(re.findall(pattern, lower(t)))) for k, _, _, t in rows]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scored = []
        for k, c in docs:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in re.findall(pattern, lower(text)) if c[t])
            if score > 0:
                scored.append((-score, k))
        out += [(item, i, k, -s) for i, (s, k) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks, size, chars", [(16, 64, 1 << 20), (1, 2, 50)])
def test_ranked_search(spark, docs, rows, monkeypatch, blocks, size, chars):
    monkeypatch.setattr(ranking, "BLOCKS_AT_ONCE", blocks)
    monkeypatch.setattr(ranking, "BLOCK_DOCS", size)
    monkeypatch.setattr(ranking, "PASS_CHARS", chars)
    texts = [rows[i][3] for i in (1, 8, 30, 77)] + [None, "", "absent words", "wa wa wa", "long", "wa " * 40 + "Ä 123"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string").selectExpr("*", "0 as key", "'x' as doc_id")
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == plain_ranking(rows, list(enumerate(texts)))
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
