"""Corpus operators on small made-up rows, with odd ones, against plain-Python versions or round trips."""

import hashlib
import math
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from plain import lower
from pyspark.sql import functions as F

from pipewatch.llm import queries
from pipewatch.llm.chat import conversation_digests, conversation_paths, escape, format_tree, unescape
from pipewatch.llm.decontamination import find_leaks
from pipewatch.llm.language import fit_languages, identify_languages
from pipewatch.llm.licenses import TEMPLATES, scan_licenses
from pipewatch.llm.mixing import mix_sources, poisson_table
from pipewatch.llm.toxicity import fit_from_labels, score_severity
from pipewatch.llm.urls import judge_urls


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("x"))


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://a.ORG/x", "http://a.org", "https://example.org/es/1?x#y", "x://www.example.org/en/17",
            "x://badexample.org/es/1", "http://a.com/de/?q", "http://com/fr/", "http://b.com/it/", "http://example.org.evil.net/es/", "a://b://c/d", "http://é.org/#"]
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id long, url string").withColumn("rule", F.lit("old")).withColumn("place", F.lit(1))

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [r for r in queries.URL_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    found = {r["key"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, queries.URL_RULES).collect()}
    assert found == {k: judged(u) for k, u in enumerate(urls * 3)}


@pytest.mark.parametrize("text", ["<turn user>", r"\</turn>", r"\\\<turn x", "</turn> \\", r"a\b <b>", "", "é\n</turn>"])
def test_escapes_are_reversible(text):
    assert unescape(escape(text)) == text
    assert not re.search(r"(?<!\\)</?turn[ >]", escape(text))


def test_conversations_read_back(spark):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    # Made-up turns: shared beginnings, a repeated conversation, markers as text, nulls and repeated rows.
    said = {1: [("user", "hi"), ("assistant", "yes </turn> ok")], 2: [("user", "hi"), ("assistant", "no"), ("user", "ü\n")],
            3: [("user", "hi"), ("assistant", "yes </turn> ok")], 4: [("assistant", None)], 5: [("user", "<|endoftext|>"), ("user", "<|endoftext|>")]}
    rows = [(k, i if k != 5 else 0, r, t) for k, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(turns, tokenizer).collect()}
    for key, own in said.items():
        learned = "".join(t or "" for r, t in own if r == "assistant")
        assert found[key]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for r, t in own).encode()).hexdigest()
        assert (found[key]["n_turns"], found[key]["loss_chars"], found[key]["loss_sha256"]) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    tree = sorted(format_tree(conversation_paths(turns), tokenizer).collect(), key=lambda r: r["start"])
    assert len(tree) == 7  # "hi" and the repeated conversation stand once
    ends = [0]
    for node in tree:
        assert node["start"] == ends[-1]
        ends.append(node["start"] + len(node["tokens"]))
        # What a turn attends to is as long as what comes before it in its conversation.
        assert sum(x["end"] - x["start"] for x in node["attends"]) == node["position"]


def test_source_mix(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None) for i in range(4000)] + [(5000, None, "silent")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit(9)).withColumn("cdf", F.lit(1))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(frame, weights=weights).collect()
    count = Counter(r["source"] for r in mixed)
    assert abs(count["big"] - 2000) < 200 and abs(count[None] - 2000) < 200
    assert len({(r["doc_id"], r["copy"]) for r in mixed}) == len(mixed)
    assert Counter(mixed) == Counter(mix_sources(frame, weights=weights).collect())
    few, many, most = (r["c"] for r in spark.createDataFrame([(2.5,), (900.0,), (1e7,)], "rate double").select(poisson_table("rate").alias("c")).collect())
    assert few["least"] == 0 and few["cdf"][3] == pytest.approx(sum(math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(4)))
    assert many["cdf"][-1] == pytest.approx(1)
    exact = sum(math.exp(k * math.log(900) - 900 - math.lgamma(k + 1)) for k in range(911))
    assert many["cdf"][910 - many["least"]] == pytest.approx(exact)
    assert len(most["cdf"]) < 100_000 and most["cdf"][10**7 - most["least"]] == pytest.approx(0.5, abs=0.001)


def test_tiny_source_meets_its_weight(spark):
    rows = [(i, "x" * 1000, "big") for i in range(100)] + [(1000, "y", "tiny")]
    weights = spark.createDataFrame([("big", 1.0), ("tiny", 1.0)], "source string, weight double")
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=weights)
    assert abs(mixed.where("source = 'tiny'").count() - 50_000) < 1500


def test_licenses(spark):
    notice = TEMPLATES[0][1]
    texts = [None, "", "Under the MIT-License! under the mit license", "apache license version 2.0", "cc by-nc", notice, notice.replace(" ", "\n"), notice[: len(notice) // 3], "ccé by nc", "the the the the"]
    found = [r for r in scan_licenses(docs(spark, texts), "doc_id").orderBy("key").collect()]
    for text, row in zip(texts, found, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
                  for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert row["n_words"] == len(words)
        assert [(p["start"], p["label"]) for p in row["phrases"]] == sorted(places)
    assert [{s["label"] for s in r["spans"]} for r in found[5:8]] == [{"mit"}, {"mit"}, set()]


def test_leaks_in_another_order(spark):
    item = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    moved = " ".join(item[15:] + ["x"] + item[:15]).upper()
    texts = [None, "", "clean text", f"start {moved} end", " ".join(item[:10]), " ".join(reversed(item)), moved + " " + " ".join(item)]
    found = {r["key"]: (r["item"], r["cover"], r["tiles"]) for r in find_leaks(docs(spark, texts), items).collect()}
    assert found == {3: (7, 1.0, 2), 6: (7, 1.0, 1)}
    assert find_leaks(docs(spark, texts), items.limit(0)).count() == 0


def test_leaks_of_short_items_and_scripts_without_blanks(spark):
    # Invented items.
    items = spark.createDataFrame([(1, "Blue whale"), (2, "水の沸点は何度ですか。"), (3, "42"), (4, "a b c d")], "item_id long, text string")
    texts = ["the blue, WHALE sings; a blue whale", "whale blue 421", "問：「水の沸点は何度ですか」と聞いた", "水", "x 42 a b c d", "a b c"]
    found = sorted((r["key"], r["item"], r["cover"], r["tiles"]) for r in find_leaks(docs(spark, texts), items).collect())
    assert found == [(0, 1, 1.0, 1), (2, 2, 1.0, 1), (4, 3, 1.0, 1), (4, 4, 1.0, 1)]


def test_languages(spark, small):
    known = spark.read.parquet(f"{small.replace('sf0.001', 'sf0.01')}/documents.parquet")
    found = queries.document_languages(spark, small.replace("sf0.001", "sf0.01")).join(known.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) > 0.98 * len(found) > 0
    model = fit_languages(known)
    pair = {r["lang"]: r["text"] for r in known.where("n_chars > 800").collect()}
    odd = identify_languages(docs(spark, [None, "", "12 !?", "—", pair["en"] + " " + pair["de"]]), model, "doc_id").orderBy("key").collect()
    assert [(r["lang_pred"], r["score"]) for r in odd[:4]] == [("und", 0.0)] * 4
    assert set(odd[4]["langs"]) == {"en", "de"}


def test_severity_of_held_out_documents(spark, small):
    root = small.replace("sf0.001", "sf0.1")
    corpus, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_from_labels(corpus, labels.where("doc_id % 2 = 0"))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    scored = score_severity(corpus.join(labels.where("doc_id % 2 = 1").withColumnRenamed("toxic", "truth"), "doc_id"), model, "doc_id")
    found = scored.join(labels.withColumnRenamed("toxic", "truth"), scored["key"] == labels["doc_id"]).collect()
    assert sum(r["toxic"] for r in found if r["truth"]) > 0.8 * sum(r["truth"] for r in found)
    assert sum(r["toxic"] for r in found if not r["truth"]) < 0.01 * len(found)
    assert [r["toxic"] for r in score_severity(docs(spark, [None, ""]), model, "doc_id").collect()] == [False, False]


def test_severity_sample_holds_only_labels_of_these_documents(spark, monkeypatch):
    monkeypatch.setattr("pipewatch.llm.toxicity.SAMPLE_DOCS", 200)
    # Made-up texts: a word of its own stands for toxic language.
    texts = docs(spark, [f"some plain words {'zzfoul' if i % 4 == 0 else 'zzfair'}" for i in range(200)])
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).alias("toxic"))
    model = fit_from_labels(texts, labels.unionAll(labels))
    assert [r["toxic"] for r in score_severity(texts, model, "doc_id").orderBy("key").collect()] == [i % 4 == 0 for i in range(200)]
