"""The corpus operators run on the tables of a data folder.

Every job is a function of the session and the folder, covers its whole table
and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense.llm import (
    divergence,
    licences,
    line_dedup,
    mixing,
    packing,
    passages,
    quality,
    quality_model,
    secret_scan,
    simhash,
    topk,
    url_filter,
)
from quaisense.llm.text import word_count, written
from quaisense.sources.tables import read_table


# Sites decided on by hand; they outrank the wildcard rules.
SITES = (
    url_filter.site_rule("block", "net/"),
    url_filter.site_rule("allow", "example.net/en/"),
    url_filter.site_rule("block", "example.com/de/"),
    url_filter.site_rule("allow", "org/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    return mixing.mix(sizes, mixing.quotas(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source", "ranges")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary; by default TOKENIZER_DIR names it.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents")
    pieces = written(packing.tokenize(docs, ranks, keep_ids=False), "pieces")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    judged = url_filter.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), SITES + url_filter.SPAM)
    by_site = F.col("rule").isin([r.name for r in SITES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for each embedding whose id is divisible by 100."""
    vectors = written(topk.quantized(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    found = topk.search(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that earlier documents have."""
    return line_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines_removed", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, counted and as a list of spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "learned")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that is a licence notice, with its family."""
    docs = read_table(spark, data_dir, "documents")
    return licences.scan(docs, licences.train(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of words in the documents that repeats in the corpus."""
    return passages.repeated(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that tell them."""
    return divergence.audit(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, as learnt from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model.train(docs, read_table(spark, data_dir, "labels"))
    return quality_model.score(docs.withColumn("held_out", quality_model.held_out()), weights).select("doc_id", "held_out", "score", "predicted")
