"""CSV readers and writers at the file boundary.

Readings files carry the twelve French headers; inside the library columns
have ASCII names (see :mod:`quaisense.schema`).  Headers bind by name, never
by position, because gateways reorder columns.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense import schema as S


# What a column's values may be, the narrowest first: a type and the form its text must have.
INFERRED_TYPES = {
    "bigint": r"^[+-]?\d+$",
    "double": r"^[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)$",
    "boolean": "^(?i)(true|false)$",
    "date": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "timestamp_ntz": r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d",
}


def _read_by_name(spark: SparkSession, path: str, recursive: bool) -> DataFrame:
    """CSV files below ``path`` as text columns, matched by name.

    One scan reads the lines of all files, and each file's header is joined to
    its lines.  Only the distinct headers reach the driver, never a list of
    files.  Columns that a file lacks are null there.
    """
    lines = spark.read.option("recursiveFileLookup", recursive).text(path)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    placed = lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), "value")
    firsts = placed.groupBy("file").agg(F.min(F.struct("place", "value")).alias("first"))
    headed = placed.join(firsts, "file").select("value", F.ltrim(F.col("first.value"), F.lit("\ufeff")).alias("header"), "place", "first.place")
    body = headed.toDF("value", "header", "place", "first").where("place != first and value != ''")

    headers = [r[0] for r in firsts.select(F.ltrim(F.col("first.value"), F.lit("\ufeff"))).distinct().collect()]
    fields = {h: next(csv.reader([h]), []) for h in sorted(headers)}
    names = list(dict.fromkeys(name for own in fields.values() for name in own))
    values = F.lit(None).cast("array<string>")
    for header, own in fields.items():
        parsed = F.from_csv("value", ", ".join(f"_{i} string" for i in range(len(own))))
        bound = [parsed[f"_{own.index(n)}"] if n in own else F.lit(None).cast("string") for n in names]
        values = F.when(F.col("header") == header, F.array(*bound)).otherwise(values)
    return body.select(values.alias("values")).select(*[F.get("values", F.lit(i)).alias(n) for i, n in enumerate(names)])


def scan_csv(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """CSV files with a header (every file below ``path``), with inferred column types.

    Columns are matched by name, whatever their order in a file.  A column's
    type is the narrowest that all its values in all files have; text fits
    always.  Inference scans the files once more; use it for previews, and
    :func:`load_readings` or the feed parser for jobs.
    """
    text = _read_by_name(spark, path, recursive)
    columns = [F.col(f"`{c}`") for c in text.columns]
    if not columns:
        return text

    def fits(c: Column, kind: str) -> Column:
        right = F.trim(c).rlike(INFERRED_TYPES[kind]) & c.try_cast(kind).isNotNull()
        return F.coalesce(F.bool_and(F.when(c.isNotNull(), right)), F.lit(False))

    found = text.agg(*[F.array(*[fits(c, kind) for kind in INFERRED_TYPES]) for c in columns]).first()
    types = [next((kind for kind, fit in zip(INFERRED_TYPES, fit) if fit), "string") for fit in found]
    return text.select(*[c.cast(kind).alias(name) for c, kind, name in zip(columns, types, text.columns)])


def _bind_readings(raw: DataFrame) -> DataFrame:
    missing = [h for h in S.FRENCH_HEADERS if h not in raw.columns]
    if missing:
        raise ValueError(f"readings CSV lacks columns {missing}")
    cols = []
    for header, (name, dtype) in zip(S.FRENCH_HEADERS, S.READING_FIELDS):
        c = F.col(f"`{header}`")
        if dtype.typeName() == "date":
            cols.append(F.try_to_date(c, "yyyy-MM-dd").alias(name))
        elif dtype.typeName() == "string":
            cols.append(c.alias(name))
        else:
            cols.append(c.try_cast(dtype).alias(name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in S.HEADER_TO_COLUMN]
    return raw.select(*cols, *extra)


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings CSV files bound by header name to the typed reading columns.

    Every field is read as text (no inference pass) and converted with
    ``try_cast``, so a malformed value becomes null instead of failing the
    job.  Columns other than the twelve are passed through.
    """
    return _bind_readings(_read_by_name(spark, path, recursive=False))


def _text_writer(writer):
    """CSV writer that keeps text exactly: no trimming of leading or trailing spaces."""
    return (
        writer.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_readings(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the twelve reading columns as CSV with the French headers and no index column."""
    out = df.select(*[F.col(n).cast("string").alias(h) for h, n in zip(S.FRENCH_HEADERS, S.READING_COLUMNS)])
    _text_writer(out.write.mode(mode)).csv(path)


def write_edge_list(edges: DataFrame, path: str, encoding: str = "UTF-16", mode: str = "errorifexists") -> None:
    """Write ``source, target, line`` as CSV files in ``encoding`` with a header row."""
    _text_writer(edges.select("source", "target", "line").write.mode(mode)).option("encoding", encoding).csv(path)


def load_edges(spark: SparkSession, path: str, encoding: str = "UTF-16") -> DataFrame:
    """Edge-list CSV files in ``encoding`` with ``source``, ``target`` and ``line`` as text.

    Multi-byte encodings need the multi-line reader, which reads each file
    in one task; edge lists are written as many files, so this scales with
    the number of files.
    """
    df = spark.read.csv(path, header=True, encoding=encoding, multiLine=True, inferSchema=False)
    return df.select(F.col("source").cast("string"), F.col("target").cast("string"), F.col("line").cast("string"))
