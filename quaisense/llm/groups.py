"""Walking through many small groups of rows inside one Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of a key in one partition and next to each other."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, which are sorted by ``keys``, cut only between groups."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        last = (batch[list(keys)] == batch[list(keys)].iloc[-1]).all(axis=1).to_numpy()
        cut = len(last) - last.sum()
        if cut:
            yield batch.iloc[:cut]
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def split_large(df: DataFrame, key: str, rows: str, most: int) -> DataFrame:
    """Adds ``cell`` so that all rows of a key meet in pairs, yet no (key, cell)
    holds more than about ``2 * most`` rows.

    ``rows`` is the column with the row count of the key.  Keys with up to
    ``most`` rows have the single cell 0.  Larger ones are dealt into parts by
    hash; each two parts, and each part with itself, meet in a cell.
    """
    parts = F.ceil(F.col(rows) / most).cast("long")
    part = F.pmod(F.xxhash64(*df.columns), parts)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda q: F.least(part, q) * parts + F.greatest(part, q))
    return df.withColumn("cell", F.explode(F.when(parts > 1, cells).otherwise(F.array(F.lit(0).cast("long")))))
