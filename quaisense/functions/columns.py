"""Column expressions shared by batch and streaming jobs.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation and works
the same on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaisense import schema as S

# Clock or timestamp text a sensor may send: optional ISO date and a space or T,
# then H[H], optional :m[m], optional :s[s] and fraction.  Group 1 is the hour.
# Java's "$" would also match before a final line break, so "\z" anchors the
# true end of the text.
HOUR_PATTERN = r"^(?:\d{4}-\d{2}-\d{2}[ T])?([01]?\d|2[0-3])(?::[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(text: str | Column) -> Column:
    """Hour 0-23 from clock text (``7:5``, ``07:05``) or timestamp text.

    The text is matched exactly as stored (no trimming); anything else,
    including null, gives null.
    """
    return F.regexp_extract(_col(text).cast("string"), HOUR_PATTERN, 1).try_cast("int")


def clock_hour(text: str | Column) -> Column:
    """Hour from ``H:m`` clock text; the same rule as :func:`hour_of_day`,
    which also accepts the padded and timestamp forms."""
    return hour_of_day(text)


def time_text_valid(text: str | Column) -> Column:
    """True when the text is a valid clock or timestamp form, null for null."""
    return _col(text).rlike(HOUR_PATTERN)


def pollution_index(
    co2: str | Column = "co2_ppm",
    pm: str | Column = "pm_ugm3",
    noise: str | Column = "noise_db",
) -> Column:
    """CO2/500 + PM/80 + noise/90, summed in that order.

    A sum, not a mean; not clamped; humidity plays no part.  A null term gives
    null, a NaN term gives NaN.
    """
    return _col(co2) / S.CO2_SCALE + _col(pm) / S.PM_SCALE + _col(noise) / S.NOISE_SCALE


def is_alert(index: str | Column, threshold: float = S.ALERT_THRESHOLD) -> Column:
    """True when the index is strictly above the threshold or NaN; false for null."""
    i = _col(index)
    return F.coalesce((i > F.lit(threshold)) | F.isnan(i), F.lit(False))


def alert_label(index: str | Column, threshold: float = S.ALERT_THRESHOLD) -> Column:
    """``ALERTE POLLUTION`` when :func:`is_alert`, else ``OK`` (a null index is OK)."""
    return F.when(is_alert(index, threshold), F.lit(S.ALERT_LABEL)).otherwise(F.lit(S.OK_LABEL))


def crowding_band(hour: str | Column) -> Column:
    """Crowding implied by the hour: rush hours high, 9-16 medium, otherwise low."""
    h = _col(hour)
    return (
        F.when(h.isin(*S.RUSH_HOURS), F.lit(S.CROWDING_HIGH))
        .when(h.between(9, 16), F.lit(S.CROWDING_MEDIUM))
        .when(h.between(0, 23), F.lit(S.CROWDING_LOW))
    )


def iso_week(date: str | Column) -> Column:
    """ISO-8601 week number (weeks start Monday, week 1 holds the first Thursday)."""
    return F.weekofyear(_col(date)).cast("int")


def iso_year(date: str | Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column that does not depend on summation order.

    Values are summed as decimals where every value has at most ten decimal
    places and fits: then the result is the same on any partitioning and equal
    means compare equal, which ranking ties rely on.  A group with another
    value, such as a huge, tiny or infinite one, gets the plain double mean.
    An aggregate expression: use it inside ``agg``.
    """
    col = _col(c)
    # Below this size, sums of ten million million values still fit.
    decimal = F.when(F.abs(col) < 1e15, col.try_cast("decimal(38,10)"))
    exact = F.coalesce(decimal.cast("double") == col, col.isNull())
    return F.when(F.bool_and(exact), F.avg(decimal).cast("double")).otherwise(F.avg(col))
