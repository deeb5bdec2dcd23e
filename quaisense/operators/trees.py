"""Regression trees and forests over one-hot categories and numbers.

Trees grow level by level.  For every node and every category value or range
of a number, the tasks sum up the rows and their labels; Spark adds these sums
and a small function per node picks the split that reduces the squared error
most.  A split on a one-hot slot parts the rows of one category value from all
others, so rows need only their category numbers and never the long vectors.
All trees of a forest share one pass over the rows per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 18
# Rows that are summed at a time, few enough for a processor's cache.
BLOCK_ROWS = 1 << 14
# Column types that tell rows apart in a bootstrap sample; vectors repeat what the numbers say.
PLAIN = ("int", "bigint", "double", "timestamp", "timestamp_ntz")
# How often a bootstrap sample takes a row, for each of 65,536 equally likely draws.
TAKEN = np.searchsorted(list(accumulate(exp(-1) / factorial(k) for k in range(9))), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int8)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= CHUNK_ROWS:
            yield pd.concat(held, ignore_index=True)
            held, rows = [], 0
    if rows:
        yield pd.concat(held, ignore_index=True)


class Forest:
    """Grown trees; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``categories`` maps each column of category numbers to its count of known
    values, ``cuts`` each number column to the borders of its ranges.  A row
    goes right if its code in ``column`` lies between ``low`` and ``high``.
    """

    def __init__(self, categories: dict[str, int], cuts: dict[str, np.ndarray], trees: int, depth: int):
        self.categories, self.cuts, self.depth = categories, cuts, depth
        self.columns = [*categories, *cuts]
        shape = trees, (2 << depth) - 1
        self.column = np.full(shape, -1)
        self.low, self.high = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        self.value = np.full(shape, np.nan)

    def part(self, begin: int, end: int) -> Forest:
        """The forest of the trees from ``begin`` up to ``end``."""
        own = Forest(self.categories, self.cuts, end - begin, self.depth)
        for name in ("column", "low", "high", "value"):
            setattr(own, name, getattr(self, name)[begin:end])
        return own

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        """Category numbers and numbers of ranges, one line per column."""
        known = [np.minimum(rows[c].to_numpy(), k) for c, k in self.categories.items()]
        return np.stack([*known, *(np.searchsorted(cuts, rows[c].to_numpy()) for c, cuts in self.cuts.items())]).astype(np.int64)

    def nodes(self, codes: np.ndarray, tree: int, levels: int, rows: np.ndarray | None = None) -> np.ndarray:
        """The node that each row, or each of ``rows``, reaches after ``levels`` splits, or the leaf before."""
        rows = np.arange(codes.shape[1]) if rows is None else rows
        at = np.zeros(len(rows), np.int64)
        flat, column, low, high = codes.ravel(), self.column[tree], self.low[tree], self.high[tree]
        for _ in range(levels):
            own = column.take(at)
            code = flat.take(own * codes.shape[1] + rows, mode="wrap")
            right = (code >= low.take(at)) & (code <= high.take(at))
            at = np.where(own < 0, at, 2 * at + 1 + right)
        return at

    def transform(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with their prediction, the mean over the trees, as column ``name``."""

        @F.pandas_udf("double")
        def predicted(part: pd.DataFrame) -> pd.Series:
            codes = self.codes(part)
            found = [self.value[tree][self.nodes(codes, tree, self.depth)] for tree in range(len(self.value))]
            return pd.Series(np.mean(found, axis=0))

        return rows.withColumn(name, predicted(F.struct(*self.columns)))


def grow(
    rows: DataFrame, categories: dict[str, int], numbers: list[str], label: str, *,
    trees: int = 1, depth: int = 5, bins: int = 32, seed: int = 42,
) -> Forest:
    """A regression tree, or a forest if ``trees`` is above 1; see :func:`grow_all`."""
    return grow_all(rows, categories, numbers, label, sizes=[trees], depth=depth, bins=bins, seed=seed)[0]


def grow_all(
    rows: DataFrame, categories: dict[str, int], numbers: list[str], label: str, *,
    sizes: list[int], depth: int = 5, bins: int = 32, seed: int = 42,
) -> list[Forest]:
    """For each of ``sizes`` a forest of as many trees, or a regression tree if it is 1,
    all grown in the same passes over the rows.

    A forest's trees each take a bootstrap sample of the rows, and each node a
    third of the features, every category value being one.  Numbers are split
    at the borders of ``bins`` ranges with about equally many rows.  ``rows`` is read
    once per level, so pass a written or persisted table.
    """
    shares = [i / bins for i in range(1, bins)]
    quantiles = rows.approxQuantile(numbers, shares, 0.1 / bins)
    cuts = {c: np.unique(np.array(q, float)) for c, q in zip(numbers, quantiles)}
    forest = Forest(categories, cuts, sum(sizes), depth)
    # The number of every tree in its own forest; none for a tree that stands alone.
    drawn = [at if size > 1 else None for size in sizes for at in range(size)]
    # The last code of a category column stands for unknown values, which no split picks out.
    widths = [k + 1 for k in categories.values()] + [len(cuts) + 1 for cuts in forest.cuts.values()]
    starts = np.r_[0, np.cumsum(widths)]
    slots = int(starts[-1])

    options = _options(list(categories.values()), widths)
    used = [F.col(c) for c in [*forest.columns, label]]
    keyed = rows.select(*used, F.xxhash64(*[F.col(f"`{c}`") for c, kind in rows.dtypes if kind in PLAIN], F.lit(seed)).alias("_draw"))

    def sums(batches: Iterator[pd.DataFrame], level: int) -> Iterator[pd.DataFrame]:
        """Rows and labels per tree, node of the level and code."""
        first, here = (1 << level) - 1, 1 << level
        for part in _chunks(batches):
            codes, labels, draws = forest.codes(part), part[label].to_numpy(float), part["_draw"].to_numpy()
            blocks = [slice(begin, begin + BLOCK_ROWS) for begin in range(0, len(part), BLOCK_ROWS)]
            blocks = [(np.ascontiguousarray(codes[:, own]), labels[own], draws[own]) for own in blocks]
            for tree, draw in enumerate(drawn):
                held = [np.zeros((2, here * width)) for width in widths]
                for codes, labels, draws in blocks:
                    weight = np.ones(len(draws)) if draw is None else _taken(draws, draw)
                    live = np.flatnonzero(weight)
                    at = forest.nodes(codes, tree, level, live) - first
                    at, live = at[at >= 0], live[at >= 0]
                    weight = weight[live]
                    weighted = weight * labels[live]
                    for own, width, (n, total) in zip(codes, widths, held):
                        key = at * width + own.take(live)
                        n += np.bincount(key, weight, here * width)
                        # Row by row, so that the size of the blocks does not change how sums are rounded.
                        np.add.at(total, key, weighted)
                found = [np.flatnonzero(n) for n, _ in held]
                yield pd.DataFrame({
                    "tree": tree,
                    "node": np.concatenate([at // width + first for at, width in zip(found, widths)]),
                    "slot": np.concatenate([at % width + start for at, width, start in zip(found, widths, starts)]),
                    "n": np.concatenate([n[at] for at, (n, _) in zip(found, held)]),
                    "total": np.concatenate([total[at] for at, (_, total) in zip(found, held)]),
                })

    def best(part: pd.DataFrame) -> pd.DataFrame:
        """The node's mean and its best split, if any reduces the error."""
        tree, node = int(part["tree"].iloc[0]), int(part["node"].iloc[0])
        n, total = np.zeros(slots), np.zeros(slots)
        n[part["slot"]], total[part["slot"]] = part["n"], part["total"]
        every, whole = n[starts[-2] :].sum(), total[starts[-2] :].sum()
        allowed = np.ones(options["feature"].max() + 1, bool)
        if drawn[tree] is not None:
            left_out = np.random.default_rng([seed, drawn[tree], node]).permutation(len(allowed))[-(-len(allowed) // 3) :]
            allowed[left_out] = False
        tried = options[allowed[options["feature"]]]
        until_n, until_total = np.r_[0, np.cumsum(n)], np.r_[0, np.cumsum(total)]
        # One slot is taken as it is: a difference of long sums would be less exact.
        one = (tried["low"] == tried["high"]).to_numpy()
        begin, end = tried["begin"].to_numpy(), tried["end"].to_numpy()
        right_n = np.where(one, n[begin], until_n[end] - until_n[begin])
        right = np.where(one, total[begin], until_total[end] - until_total[begin])
        both = (right_n > 0) & (right_n < every)
        row = {"tree": tree, "node": node, "column": -1, "low": 0, "high": 0, "value": whole / every, "left": 0.0, "right": 0.0}
        if both.any():
            tried, right_n, right = tried[both], right_n[both], right[both]
            gain = right**2 / right_n + (whole - right) ** 2 / (every - right_n) - whole**2 / every
            at = int(gain.argmax())
            if gain[at] > 1e-12 * whole**2 / every:
                chosen = tried.iloc[at]
                row |= {c: int(chosen[c]) for c in ("column", "low", "high")}
                row |= {"left": (whole - right[at]) / (every - right_n[at]), "right": right[at] / right_n[at]}
        return pd.DataFrame([row])

    for level in range(depth):
        summed = keyed.mapInPandas(lambda batches, level=level: sums(batches, level), "tree int, node int, slot int, n double, total double")
        summed = summed.groupBy("tree", "node", "slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        splits = summed.groupBy("tree", "node").applyInPandas(
            best, "tree int, node int, column int, low long, high long, value double, left double, right double"
        )
        for s in splits.collect():
            at = s["tree"], s["node"]
            forest.value[at] = s["value"]
            if s["column"] >= 0:
                forest.column[at], forest.low[at], forest.high[at] = s["column"], s["low"], s["high"]
                forest.value[s["tree"], 2 * s["node"] + 1], forest.value[s["tree"], 2 * s["node"] + 2] = s["left"], s["right"]
    return [forest.part(end - size, end) for size, end in zip(sizes, accumulate(sizes))]


def _taken(draws: np.ndarray, tree: int) -> np.ndarray:
    """How often the tree's bootstrap sample takes each row."""
    mixed = draws.astype(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return TAKEN[mixed >> np.uint64(48)].astype(float)


def _options(known: list[int], widths: list[int]) -> pd.DataFrame:
    """All splits: the codes ``low`` to ``high`` of a column, with their slots, go right."""
    rows, start, feature = [], 0, 0
    for column, width in enumerate(widths):
        if column < len(known):
            rows += [(feature + k, column, k, k, start + k, start + k + 1) for k in range(known[column])]
            feature += known[column]
        else:
            rows += [(feature, column, k, width - 1, start + k, start + width) for k in range(1, width)]
            feature += 1
        start += width
    return pd.DataFrame(rows, columns=["feature", "column", "low", "high", "begin", "end"])
