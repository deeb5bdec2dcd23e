"""Exact search for the vectors with the highest inner product.

Every query is scored against every vector.  Where the k-th highest score of a
query lies is found by histograms of its scores, summed over all partitions and
made finer around the k-th score until it is known exactly.  Then only scores
above it are kept, and of those equal to it as many as are missing, by smallest
id.

Queries go in blocks of QUERY_BLOCK vectors.  One block at a time is sent to
all executors, so what is broadcast does not grow with the tables, and the
vectors searched are never shuffled.  From a histogram a partition reports only
the bins that hold its own k highest scores: lower ones cannot hold the k-th
score overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaisense.llm.text import written
from quaisense.session import job_dir

QUERY_BLOCK = 4096
BINS = 1024
SCORED_TOGETHER = 2_000_000
EXACT = 2.0**53


def quantized(vectors: DataFrame, id: str, vector: str, scale: int = 1024) -> DataFrame:
    """``id`` and ``vector`` with ``floor(scale * x)`` for every component x.

    Null vectors and such with a null, NaN or infinite component are left out.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.where(v.isNotNull() & usable & F.col("id").isNotNull()).select(
        "id", F.transform(v, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; components that are missing at the end count as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v[:width]
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact."""
    size = np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if size < EXACT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class _Block:
    """A block of queries; walks over the vectors of a partition."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix

    def scored(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, their scores (a row per query) and which of them are the query itself."""
        step = max(1, SCORED_TOGETHER // max(1, len(self.ids)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                ids = part["id"].to_numpy()
                yield ids, _scores(self.matrix, _matrix(part["vector"], self.matrix.shape[1])), ids == self.ids[:, None]


def _kth_scores(block: _Block, sent: Broadcast, vectors: DataFrame, k: int) -> np.ndarray:
    """The k-th highest score of each query; the lowest where there are fewer than k."""
    n = len(block.ids)

    def extent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
        for _, scores, own in sent.value.scored(batches):
            low = np.minimum(low, np.where(own, low[:, None], scores).min(axis=1))
            high = np.maximum(high, np.where(own, high[:, None], scores).max(axis=1))
        yield pd.DataFrame({"query": np.arange(n), "low": low, "high": high})

    low, high = np.zeros((2, n), np.int64)
    ends = vectors.mapInPandas(extent, "query int, low long, high long").groupBy("query").agg(F.min("low"), F.max("high"))
    for query, least, most in ends.where("min(low) <= max(high)").collect():
        low[query], high[query] = least, most
    while (low < high).any():
        width = (high - low) // BINS + 1

        def histogram(batches: Iterator[pd.DataFrame], low=low, high=high, width=width) -> Iterator[pd.DataFrame]:
            # One more bin for what is above the range.
            counts = np.zeros((n, BINS + 1), np.int64)
            for _, scores, own in sent.value.scored(batches):
                query, at = np.nonzero((scores >= low[:, None]) & ~own)
                found = scores[query, at]
                bins = np.where(found > high[query], BINS, (found - low[query]) // width[query])
                counts += np.bincount(query * (BINS + 1) + bins, minlength=counts.size).reshape(counts.shape)
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (higher < k))
            yield pd.DataFrame({"query": query, "bin": bins, "n": counts[query, bins]})

        total = vectors.mapInPandas(histogram, "query int, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        holds = F.coalesce(F.max(F.when(F.col("reached") >= k, F.col("bin"))), F.min("bin"))
        for query, bin_ in total.withColumn("reached", reached).groupBy("query").agg(holds).collect():
            low[query] += bin_ * width[query]
            high[query] = min(high[query], low[query] + width[query] - 1)
    return low


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``id`` and ``vector``, an array of longs.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores go by
    smaller id.  A vector is no answer to a query with its own id.  Queries
    with fewer candidates get all of them, so an empty table gives no rows.
    Repeated queries are answered once, repeated vectors count one by one.
    """
    spark = vectors.sparkSession
    queries = written(queries.dropDuplicates(["id"]), "queries")
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = "query_id long, rank int, id long, score long"
    path = job_dir(spark, "top_scores")
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        if rows.empty:
            continue
        block = _Block(rows["id"].to_numpy(), _matrix(rows["vector"], int(rows["vector"].map(len).max())))
        sent = spark.sparkContext.broadcast(block)
        kth = _kth_scores(block, sent, vectors, k)

        def best(batches: Iterator[pd.DataFrame], sent=sent, kth=kth) -> Iterator[pd.DataFrame]:
            kept = pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
            for ids, scores, own in sent.value.scored(batches):
                query, at = np.nonzero((scores >= kth[:, None]) & ~own)
                new = pd.DataFrame({"query_id": sent.value.ids[query], "id": ids[at], "score": scores[query, at]})
                kept = pd.concat([kept, new]).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                kept = kept.groupby("query_id").head(k)
            yield kept

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        found = vectors.mapInPandas(best, "query_id long, id long, score long").withColumn("rank", F.row_number().over(order))
        found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
        sent.unpersist()
    return spark.read.schema(schema).parquet(path)
