"""Mixing sources to target weights.

Sources are cut into slices of about ``shard_docs`` documents, and a seeded hash
deals the slices into shards.  A rare source thus lies whole in one shard, where
its share is not rounded away bit by bit.  In a shard the documents of
a source, in seeded order, form an endless stream of words that starts over
when it ends, cut into blocks of ``block_words`` words.  Each shard's blocks
are apportioned to its sources by the highest quotients of target and odd
divisor (Sainte-Lague), which gives every source an integer quota.  The quota
is a run of blocks that starts at a seeded block, so a source with a high
target repeats its documents evenly and one with a low target gives a seeded
sample.  Blocks are one word by default, so that sources of a few words meet
their targets too; longer blocks make coarser quotas.

Only single numbers reach the Spark driver, whatever the number of sources,
and no task holds more than a shard.  All choices hang on ids and seeds, so
reruns agree.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quaisense.llm.text import WORD, written
from quaisense.operators.graph import dense_ids

BLOCK_WORDS = 1
SHARD_DOCS = 4096
KEYS = ("doc_id", "source", "size")
MAX_PASSES = 3


def apportion(targets: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats for each target by highest quotients ``target / (2 * seats + 1)``.

    No one gets more than ``most``; equal quotients go to the earlier target.
    """
    targets = np.asarray(targets, float)
    most = np.where(targets > 0, most, 0).astype(np.int64)
    if most.sum() <= seats:
        return most

    def given(divisor: float) -> np.ndarray:
        return np.minimum(most, np.floor(np.minimum(targets / divisor + 0.5, most)).astype(np.int64))

    # The smallest divisor that hands out no more than there is, then seat by seat.
    low, high = 0.0, 2.0 * targets.max() + 1.0
    for _ in range(100):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if given(middle).sum() > seats:
            low = middle
        else:
            high = middle
    got = given(high)
    quotients = [(-t / (2 * g + 1), i) for i, (t, g) in enumerate(zip(targets, got)) if g < most[i]]
    heapq.heapify(quotients)
    for _ in range(seats - int(got.sum())):
        _, i = heapq.heappop(quotients)
        got[i] += 1
        if got[i] < most[i]:
            heapq.heappush(quotients, (-targets[i] / (2 * got[i] + 1), i))
    return got


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by code point of the source, null last."""
    named = dense_ids(sources.where("source is not null"), "source", "place")
    unnamed = sources.where("source is null").withColumn("place", F.lit(named.count()).cast("long"))
    turn = F.col("place") % len(weights)
    return named.unionByName(unnamed).withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("place")


def add_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``.

    The targets share the total size by weight.  A target stops at
    ``max_passes`` times the source's size, and the excess goes to the others
    by weight until none is above.
    """
    most = F.col("source_size") * float(max_passes)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, capped = (total or 0) / (weights or 1), 0
    while True:
        full = most <= F.lit(level) * F.col("weight")
        n, held, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (total - held) / free
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def quotas(
    sizes: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    block_words: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
) -> DataFrame:
    """Quota of every source in every shard.

    ``sizes`` has a row per document with ``doc_id``, ``source`` and ``size``;
    it is read a few times.  Returns ``shards``, ``slices`` (of the source),
    ``shard``, ``source``, ``source_size``, ``target``, ``cell_size`` (words of
    the source in the shard) and ``quota`` (blocks to take).
    """
    sources = written(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")), "mix_sources"
    )
    docs = sources.agg(F.sum("docs")).first()[0] or 0
    shards = max(1, -(-docs // shard_docs))
    sliced = sources.withColumn("slices", F.ceil(F.col("docs") / shard_docs)).drop("docs")
    targets = written(add_targets(written(cyclic_weights(sliced, weights), "mix_weights"), max_passes), "mix_targets")
    cells = (
        _sharded(sizes.select("doc_id", "source", "size"), targets, shards, seed)
        .groupBy("shard", F.col("source").alias("s"))
        .agg(F.sum("size").alias("cell_size"))
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .select("slices", "shard", "source", "source_size", "target", "cell_size")
    )

    def share(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("source", na_position="last", ignore_index=True)
        size = cells["cell_size"].to_numpy()
        wanted = cells["target"].to_numpy() * size / np.maximum(cells["source_size"].to_numpy(), 1)
        seats = int(round(wanted.sum() / block_words))
        return cells.assign(quota=apportion(wanted, seats, max_passes * size // block_words))

    shared = cells.groupBy("shard").applyInPandas(share, StructType([*cells.schema, StructField("quota", LongType())]))
    return shared.withColumn("shards", F.lit(shards).cast("long"))


def _sharded(docs: DataFrame, sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with their ``shard``.

    Only sources of several slices are looked up: at most one for each
    ``shard_docs`` documents, and Spark broadcasts them if they are small.
    The size spreads documents without an id.
    """
    large = sources.where("slices > 1").select(F.col("source").alias("large_source"), "slices").distinct()
    part = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.coalesce("slices", F.lit(1)).cast("long"))
    return (
        docs.join(large, F.col("source").eqNullSafe(F.col("large_source")), "left")
        .withColumn("shard", F.pmod(F.xxhash64("source", part, F.lit(seed)), F.lit(shards).cast("long")))
        .drop("large_source", "slices")
    )


def mix(docs: DataFrame, quotas: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """What the mix takes of every document of ``docs`` (``doc_id``, ``source``,
    ``size`` and any other columns).

    Adds ``source_size`` and ``target`` of its source, ``taken`` (words,
    repeats counted) and ``ranges``, the stretches ``(first_word, words)`` to
    emit: one per full pass and one or two for the pass that is cut.  Columns
    of ``docs`` with these four names are replaced, all others are kept.

    Null sources form a source of their own.  Documents without words are
    kept and give nothing.  Repeated rows count as documents of their own.  An
    empty table gives an empty result.
    """
    quotas = written(quotas, "mix_quotas")
    shards = (quotas.agg(F.max("shards")).first()[0]) or 1
    own = [c for c in docs.columns if c not in ("source_size", "target", "taken", "ranges")]
    # Other columns travel in one struct, where their names cannot meet those used here.
    others = F.struct(F.lit(None).cast("int").alias("_"), *[F.col(f"`{c}`").alias(f"_{c}") for c in own if c not in KEYS])
    placed = _sharded(docs.select(*KEYS, others.alias("others")), quotas, shards, seed)
    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64("doc_id", "size", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = quotas.select(
        F.col("shard").alias("q_shard"), F.col("source").alias("q_source"), "source_size", "target", "cell_size", "quota"
    )
    joined = placed.withColumn("begin", end - F.col("size")).join(
        cells, (F.col("shard") == F.col("q_shard")) & F.col("source").eqNullSafe(F.col("q_source"))
    )
    words = F.col("quota") * block_words
    size = F.greatest("cell_size", F.lit(1))
    first = F.pmod(F.xxhash64("shard", "source", F.lit(seed + 2)), F.ceil(size / block_words)) * block_words

    def stretch(start, stop):
        """The document's part of the words from ``start`` to ``stop`` of its stream."""
        a = F.greatest("begin", start)
        b = F.least(F.col("begin") + F.col("size"), stop)
        return F.struct((a - F.col("begin")).alias("first_word"), F.greatest(b - a, F.lit(0)).alias("words"))

    rest = words % size
    full = F.struct(F.lit(0).cast("long").alias("first_word"), F.col("size").alias("words"))
    ranges = F.concat(
        F.array_repeat(full, F.floor(words / size).cast("int")),
        F.array(
            stretch(F.col("first"), F.least(F.col("first") + rest, size)),
            stretch(F.lit(0).cast("long"), F.col("first") + rest - size),
        ),
    )
    return (
        joined.withColumn("first", first)
        .withColumn("ranges", F.filter(ranges, lambda r: r["words"] > 0))
        .withColumn("taken", F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["words"]))
        .select(
            *[F.col(c) if c in KEYS else F.col("others").getField(f"_{c}").alias(c) for c in own],
            "source_size", "target", "taken", "ranges",
        )
    )


def emit(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix as rows: one per stretch taken, cut at words."""
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for t, first, n in zip(texts, firsts, counts):
            spans = [m.span() for m in word.finditer(t)][first : first + n]
            out.append(t[spans[0][0] : spans[-1][1]])
        return pd.Series(out, dtype="object")

    own = [c for c in mixed.columns if c != "ranges"]
    rows = mixed.select(*[F.col(f"`{c}`") for c in own], F.explode("ranges").alias("range"))
    whole = F.col("range.words") == F.col("size")
    parts = rows.where(~whole).withColumn(text, cut(text, "range.first_word", "range.words"))
    return rows.where(whole).unionByName(parts).drop("range")
