"""Jobs over a folder of corpus tables: each takes a session and the folder, and returns one result table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.llm.decontamination import find_leaks
from pipewatch.llm.divergence import compare_sources
from pipewatch.llm.embeddings import link_embeddings
from pipewatch.llm.jaccard import Similarity, jaccard_join
from pipewatch.llm.language import fit_languages, identify_languages
from pipewatch.llm.licenses import scan_licenses
from pipewatch.llm.mixing import mix_sources
from pipewatch.llm.packing import pack_documents
from pipewatch.llm.ranking import rank_documents
from pipewatch.llm.substrings import remove_repeats
from pipewatch.llm.toxicity import fit_from_labels, score_severity
from pipewatch.llm.urls import Rule, judge_urls
from pipewatch.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document: doc_id, severity, grade, toxic."""
    docs = read_table(spark, root, "documents")
    model = fit_from_labels(docs, read_table(spark, root, "labels"))
    return score_severity(docs, model, "doc_id").withColumnRenamed("key", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors at cosine 0.95 or more: vec_id, n_links, component_id, and whether the vector is its group's first."""
    found = link_embeddings(read_table(spark, root, "embeddings"))
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("key").eqNullSafe(F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without runs of 13 words that an earlier one holds."""
    return remove_repeats(read_table(spark, root, "documents")).select(F.col("key").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The longest rule that fits each page's url, and its verdict."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES).withColumnRenamed("key", "page_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents with small sources lifted: columns of documents and the number of the copy, in random order."""
    return mix_sources(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90 % or more: doc_id, n_shingles, component_id."""
    found = jaccard_join(read_table(spark, root, "documents"), like=Similarity(size=3, percent=90))
    return found.select(F.col("key").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a test item's words in long runs: doc_id, item_id, cover, tiles."""
    found = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnsRenamed({"key": "doc_id", "item": "item_id"})


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document, with the places of the phrases that name them.

    `score` is 1 where a phrase stands, else the covered part of the best template, else 0.
    """
    found = scan_licenses(read_table(spark, root, "documents"), "doc_id")
    base = F.array_distinct(F.col("phrases.label"))
    starts = F.col("phrases.start")
    n_base = F.size("phrases").cast("long")
    return found.select(
        F.col("key").alias("doc_id"), "n_words", n_base.alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"), F.array_join(F.sort_array(F.array_union(base, F.col("spans.label"))), ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0))).alias("score"),
    )


def _held_out() -> Column:
    """A third of all documents, by a checksum of the id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document, by a model learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~F.coalesce(_held_out(), F.lit(False))))
    found = identify_languages(docs, model, "doc_id").withColumnRenamed("key", "doc_id")
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def packed_windows(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training windows of 4096 tokens: the place of each piece, and a checksum of its ids.

    `tokenizer_dir` holds word_bpe_49k.json; without it, the environment variable TOKENIZER_DIR names the folder.
    """
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer, end_id=2)
    return pieces.select(
        F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"), F.col("sequence").alias("sequence_id"), "offset",
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that stand out in each: lang, source, part, item, value, rank."""
    return compare_sources(read_table(spark, root, "documents"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most rare words with each benchmark item: item_id, rank, doc_id, score."""
    found = rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "key": "doc_id"})
