"""Parsing of the CSV files gateways drop into the feed folder.

A file's first line is its header.  Headers name the twelve reading fields
in any order, may add extra columns (ignored) and may start with a byte-order
mark.  A file whose header lacks or repeats one of the twelve names is
rejected whole.  In accepted files blank lines are skipped, a field wholly
inside double quotes loses them, and a line whose field count differs from
the header's is malformed.  Fields bind to columns by header name; empty
fields are null and values that do not convert are null.

The same column expressions serve two inputs:

* :func:`files_summary` + :func:`first_deliveries` - the landing table of
  feed lines (one row per stored line), where a file name can be delivered
  more than once and only its earliest delivery counts;
* :func:`file_lines` - whole files from a Structured Streaming file source.

Both produce one row per line with ``file_name, line_no, raw_line,
header``; :func:`classify` and :func:`bind_readings` do the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaisense import schema as S

BOM = "\ufeff"  # byte-order mark some gateways put before the header

# Line status values.
HEADER = "header"
BLANK = "blank"
LOADED = "loaded"
MALFORMED = "malformed"
REJECTED = "rejected_file"


def files_summary(lines: DataFrame) -> DataFrame:
    """One row per file name: first arrival, number of deliveries, and the
    header (line 1) of the first delivery, null when that delivery has none.

    One aggregate: the smallest ``(arrived_at, line_no, raw_line)`` of a
    name is the first line of its first delivery.
    """
    first = F.min(F.struct("arrived_at", "line_no", "raw_line"))
    return (
        lines.groupBy("file_name")
        .agg(first.alias("_first"), F.count_distinct("arrived_at").alias("deliveries"))
        .select(
            "file_name",
            F.col("_first.arrived_at").alias("first_arrival"),
            "deliveries",
            F.when(F.col("_first.line_no") == 1, F.col("_first.raw_line")).alias("header"),
        )
    )


def first_deliveries(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lines of each file's earliest delivery, with the file's header.

    Joins the lines with the per-file summary (one row per file), so a large
    file is never gathered in one task.
    """
    files = files if files is not None else files_summary(lines)
    return lines.join(
        files.select("file_name", F.col("first_arrival").alias("arrived_at"), "header"),
        ["file_name", "arrived_at"],
    )


def file_lines(files: DataFrame, text_col: str = "value", name_col: str = "file_name") -> DataFrame:
    """Split whole-file rows into ``(file_name, line_no, raw_line, header)``.

    A final line break does not open an extra line; ``\\r\\n`` and ``\\n``
    both end a line.
    """
    text = F.col(text_col)
    body = F.when(text.endswith("\n"), F.regexp_replace(text, r"\r?\n\z", "")).otherwise(text)
    # Split once and take the header before exploding, so every line row
    # carries the short header, not the whole file text.
    split = files.select(F.col(name_col).alias("file_name"), F.split(body, r"\r?\n", -1).alias("_parts"))
    headed = split.select("file_name", F.col("_parts").getItem(0).alias("header"), "_parts")
    return headed.select("file_name", "header", F.posexplode("_parts").alias("_pos", "raw_line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "raw_line", "header"
    )


def header_fields(header: str | Column = "header") -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.split(F.regexp_replace(h, f"^{BOM}", ""), ",", -1)


def header_accepted(fields: Column) -> Column:
    """True when every one of the twelve names occurs exactly once."""
    ok = F.lit(True)
    for name in S.FRENCH_HEADERS:
        ok = ok & (F.size(F.filter(fields, _equals(name))) == 1)
    return F.coalesce(ok, F.lit(False))


def _equals(name: str):
    def test(x: Column) -> Column:
        return x == F.lit(name)

    return test


def unquote(field: Column) -> Column:
    """A field wholly inside double quotes without them; other fields as they are."""
    return F.when(field.rlike(QUOTED), F.regexp_extract(field, QUOTED, 1)).otherwise(field)


QUOTED = r'^"(.*)"\z'


def classify(lines: DataFrame) -> DataFrame:
    """Add ``_hfields``, ``_fields``, ``accepted`` and ``status`` to header-attached lines.

    ``status`` is ``header`` (line 1), ``blank``, ``loaded``, ``malformed``
    or, for every non-blank line of a rejected file, ``rejected_file``.
    """
    raw = F.col("raw_line")
    blank = F.trim(raw) == ""
    df = (
        lines.withColumn("_hfields", header_fields("header"))
        .withColumn("accepted", header_accepted(F.col("_hfields")))
        .withColumn("_fields", F.transform(F.split(raw, ",", -1), unquote))
    )
    status = (
        F.when(F.col("line_no") > 1, None)
        .when(~F.col("accepted"), F.lit(REJECTED))
        .otherwise(F.lit(HEADER))
    )
    body = (
        F.when(blank, F.lit(BLANK))
        .when(~F.col("accepted"), F.lit(REJECTED))
        .when(F.size("_fields") != F.size("_hfields"), F.lit(MALFORMED))
        .otherwise(F.lit(LOADED))
    )
    first_line = F.when(blank & ~F.col("accepted"), F.lit(BLANK)).otherwise(status)
    return df.withColumn("status", F.when(F.col("line_no") == 1, first_line).otherwise(body))


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_hfields"), F.lit(name)).cast("int")
    value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
    return F.when(value != "", value)


def bind_readings(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loaded lines as typed readings ``(file_name, line_no, reading_date ... crowding)``.

    Dates parse as ``yyyy-MM-dd``; measures and the week number use
    ``try_cast`` (``NaN`` is a double); text is kept exactly.
    """
    cols = [F.col("file_name"), F.col("line_no")]
    for header, (name, dtype) in zip(S.FRENCH_HEADERS, S.READING_FIELDS):
        v = _field(header)
        if dtype.typeName() == "date":
            cols.append(F.try_to_date(v, "yyyy-MM-dd").alias(name))
        elif dtype.typeName() == "string":
            cols.append(v.alias(name))
        else:
            cols.append(v.try_cast(dtype).alias(name))
    return classified.where(F.col("status") == LOADED).select(*cols, *[F.col(k) for k in keep])


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: every non-blank line of a rejected file
    (``rejected_file``) and every malformed line of an accepted one."""
    return classified.where(F.col("status").isin(REJECTED, MALFORMED)).select(
        "file_name", "line_no", F.col("status").alias("reason"), "raw_line"
    )


def validation(files: DataFrame, classified: DataFrame) -> DataFrame:
    """One record per file: deliveries, acceptance, loaded, malformed and blank lines."""
    counts = classified.groupBy("file_name").agg(
        F.count(F.when(F.col("status") == LOADED, 1)).alias("loaded_lines"),
        F.count(F.when(F.col("status") == MALFORMED, 1)).alias("malformed_lines"),
        F.count(F.when((F.col("status") == BLANK) & (F.col("line_no") > 1), 1)).alias("blank_lines"),
    )
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "first_arrival",
        "deliveries",
        header_accepted(header_fields("header")).alias("accepted"),
        F.coalesce("loaded_lines", F.lit(0)).cast("bigint").alias("loaded_lines"),
        F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
    )


def parse_feed_table(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the feed-lines landing table.

    Returns ``(readings, quarantine, validation)`` built from the first
    delivery of every file name.
    """
    files = files_summary(lines)
    classified = classify(first_deliveries(lines, files))
    return bind_readings(classified), quarantine(classified), validation(files, classified)
