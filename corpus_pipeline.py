"""From raw documents to packed training sequences.

STAGES holds the steps in order.  Each is a function of the session, the
documents that the step before it kept, and the data folder.  :func:`run`
applies them to a folder's documents and writes every result before the next
step reads it, so a failure costs one step at most.

Null texts count as empty and fail the quality rules.  An empty table gives an
empty result.  Further columns of the documents, whatever their names, pass
through all steps but the last unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense.llm import line_dedup, mixing, packing, quality, simhash
from quaisense.llm.text import word_count, written
from quaisense.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that all quality rules keep."""
    return _restored(quality.judge(_set_apart(docs), "own_text").where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the runs of lines that earlier ones have."""
    return _with_length(line_dedup.remove_repeats(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in the wanted proportions: documents repeated, kept, cut or left out."""
    sized = _set_apart(docs).select(
        "*", F.col("own_doc_id").alias("doc_id"), F.col("own_source").alias("source"), word_count(F.col("own_text")).alias("size")
    )
    quotas = mixing.quotas(written(sized.select("doc_id", "source", "size"), "document_sizes"))
    return _with_length(_restored(mixing.emit(mixing.mix(sized, quotas), "own_text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all pieces, and their places in sequences of 1024 tokens.

    TOKENIZER_DIR names the folder of the vocabulary.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(written(packing.tokenize(docs, ranks), "pieces"))


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own_`` before every name, which no stage gives to a column it adds."""
    return docs.select(*[F.col(f"`{c}`").alias(f"own_{c}") for c in docs.columns])


def _restored(docs: DataFrame) -> DataFrame:
    """The columns that :func:`_set_apart` renamed, under their old names."""
    return docs.select(*[F.col(f"`{c}`").alias(c[4:]) for c in docs.columns if c.startswith("own_")])


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of its new texts."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("quality", keep_good),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
