"""Cleaning of the readings landing table.

The landing table carries exact copies (resends) and rows with missing or
NaN values.  Cleaning keeps one copy of each row and drops incomplete rows;
it never trims, range-checks or imputes, so sentinels and spikes stay.

Rows of the landing table that agree on ``(reading_id, ingested_at)`` are
byte-for-byte copies, so deduplication keys on those two columns: the
shuffle hashes two values instead of fourteen, and Catalyst prunes every
column the following analysis does not use out of the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COPY_KEY = ["reading_id", "ingested_at"]


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        term = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            term = term & ~F.isnan(c)
        cond = cond & term
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows without a null in any column and without NaN in any double column.

    Empty or blank strings are values and stay.  The null tests reach the
    Parquet reader as pushed filters.
    """
    return df.where(_complete(df))


def drop_duplicates(df: DataFrame, key: list[str] | None = COPY_KEY) -> DataFrame:
    """One copy of each repeated row.

    ``key`` names columns on which equal rows are known to be full copies;
    with ``key=None`` every column is compared (null equals null, NaN equals
    NaN).  With a key the rows are dealt out by it before copies are looked for:
    the aggregate sorts whole rows, and doing so before the shuffle as well
    would spill every large input split to find few copies.
    """
    if key and all(k in df.columns for k in key):
        return df.repartition(*key).dropDuplicates(key)
    return df.dropDuplicates()


def clean(df: DataFrame, key: list[str] | None = COPY_KEY) -> DataFrame:
    """Drop incomplete rows, then keep one copy of each row.

    The two steps commute; filtering first shrinks the shuffle.  Corrections
    (same ``reading_id``, later ``ingested_at``) are different rows and stay.
    """
    return drop_duplicates(drop_incomplete(df), key)


def latest_versions(df: DataFrame, key: str = "reading_id", version: str = "ingested_at") -> DataFrame:
    """The most recent version of each reading: per ``key``, the row with the
    greatest ``version``, all columns as stored (nulls and NaN kept).

    Built as an aggregate with ``max_by``, so the result does not depend on
    arrival order.  The rows are dealt out by ``key`` first, as in
    :func:`drop_duplicates`: the aggregate sorts whole rows, and a task would
    otherwise hold all rows of a large input split in memory to find few old versions.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (
        df.repartition(key)
        .groupBy(key)
        .agg(F.max_by(packed, F.col(version)).alias("_row"))
        .select(*[F.col(f"_row.`{c}`").alias(c) for c in cols])
    )
