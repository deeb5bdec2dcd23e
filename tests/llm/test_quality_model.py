"""The learner on held-out documents, and odd input."""

from __future__ import annotations

import os
import zlib

import numpy as np

from quaisense.llm import jobs, quality_model


def test_held_out_documents_are_judged_right(spark, data_root, sf_medium):
    got = jobs.document_scores(spark, sf_medium).toPandas()
    assert list(got.columns) == ["doc_id", "held_out", "score", "predicted"]
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet"))
    assert len(got) == docs.count() and got["score"].between(0, 1).all()
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in got["doc_id"]]).all()
    assert (got["predicted"] == (got["score"] >= 0.3)).all()
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet")).toPandas()
    held = got[got["held_out"]].merge(labels, on="doc_id")
    good, bad = held[held["quality"] == 1]["score"], held[held["quality"] == 0]["score"]
    assert len(bad) > 5 and np.mean([g > b for g in good for b in bad]) > 0.98
    assert (held["predicted"] == held["quality"]).mean() > 0.95


def test_odd_texts_and_labels(spark):
    """Repeated ids, ids without a number, labels missing or unknown, and columns named like the result's."""
    rows = [(None, None, 1), (1, "", 2), (1, "good words here", 3), (2, "bad !! bad !!", 4), (2**60 + 1, "x " * 200_000, 5), (3, "good words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (3, 7), (None, 1)], "doc_id long, quality int")
    weights = quality_model.train(docs, labels, updates=200)
    got = quality_model.score(docs, weights).toPandas()
    assert len(got) == 6 and got["score"].between(0, 1).all()
    assert len(weights) == (1 << quality_model.BITS) + 1
    again = quality_model.train(docs.repartition(3), labels, updates=200)
    assert np.array_equal(weights, again)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    weights = quality_model.train(docs, labels)
    assert not weights.any()
    assert quality_model.score(docs, weights).count() == 0
