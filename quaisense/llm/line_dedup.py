"""Removing runs of lines that an earlier document already has.

A document is a sequence of line hashes.  A run counts from RUN_WORDS words or
``run`` lines on, so one line with enough words is a run by itself.  Compared
are the shortest windows of lines that count.  Every line of a longer run lies
in such a window of it, so overlapping windows that occur earlier join to the
longest run.  A text too short for any window is a single one, and goes where
an earlier text is the same.

In every window the smallest line hash is selected.  Selected lines that occur
once are dropped at once, which leaves little to compare.

Nothing is paired: a line shared by a third of all documents costs one row for
each place, and the earliest place of a window comes from an aggregate that
combines before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaisense.llm.text import word_count, written

RUN_LINES = 3
RUN_WORDS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _windows(lines: Column, run: int) -> Column:
    """The shortest windows that count: hash, first and last line, number of lines and selected line hash."""
    count = F.size(lines)

    def counts(i: Column, n: int | Column) -> Column:
        words = F.aggregate(F.slice(lines, i, n), F.lit(0).cast("long"), lambda total, x: total + x["words"])
        return (words >= RUN_WORDS) | (F.least(F.lit(run), count) == n)

    def starting(i: Column) -> Column:
        """Sizes of the windows from line ``i`` on that no longer count without their first or their last line."""
        sizes = F.sequence(F.lit(1), F.least(F.lit(run), count - i + 1))
        return F.filter(sizes, lambda n: counts(i, n) & ((n == 1) | ~(counts(i, n - 1) & counts(i + 1, n - 1))))

    def window(i: Column, n: Column) -> Column:
        part = F.slice(lines, i, n)
        return F.struct(
            F.xxhash64(part["hash"]).alias("window"),
            F.array_min(part["hash"]).alias("selected"),
            i.alias("place"),
            n.alias("size"),
            F.get(part, 0)["line"].alias("first_line"),
            F.get(part, n - 1)["line"].alias("last_line"),
        )

    every = F.transform(F.sequence(F.lit(1), count), lambda i: F.transform(starting(i), lambda n: window(i, n)))
    return F.when(count > 0, F.flatten(every))


def repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", run: int = RUN_LINES) -> DataFrame:
    """Windows of up to ``run`` lines that occur earlier: by id, then by place.

    Returns ``id``, ``text_hash``, ``first_line`` and ``last_line`` (from 0).
    Lines are compared without the white space around them, and lines without
    a word are skipped.  A window that overlaps its own earliest place in the
    same document does not count, so the first run stays whole.  Rows that
    repeat id and text count as one document.
    """
    lines = F.transform(_lines(F.col("text")), lambda x, i: F.struct(F.xxhash64(F.trim(x)).alias("hash"), i.alias("line"), word_count(x).alias("words")))
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    hashed = rows.select("id", F.xxhash64("text").alias("text_hash"), F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
    windows = written(hashed.select("id", "text_hash", F.inline(_windows(F.col("lines"), run))), "line_windows")

    # Both tables are written before they are joined: Spark splits a join's hot keys only between two plain shuffles.
    shared = windows.groupBy("selected").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("selected")
    met = windows.join(written(shared, "shared_lines"), "selected", "left_semi")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "place")
    earliest = met.groupBy("window").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("text_hash") == F.col("kept.text_hash"))
    later = ~same | (F.col("place") >= F.col("kept.place") + F.col("size"))
    return met.join(written(earliest, "earliest_windows"), "window").where(later).select(F.col("id").alias(id), "text_hash", "first_line", "last_line")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", run: int = RUN_LINES) -> DataFrame:
    """``docs`` without repeated runs of lines, and ``n_lines_removed``.

    Every row stays: a document whose lines all occur earlier keeps an empty
    text.  Lines without a word inside a removed run go with it.  Each
    removed line still stands in an earlier place.  Null texts stay null.
    """
    runs = repeated_runs(docs, id, text, run)
    gone = runs.groupBy(F.col(id).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first_line", "last_line")))).alias("_gone")
    )
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines_removed")]
    body = F.col(f"`{text}`")
    lines = _lines(body)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    kept = F.element_at(F.transform(F.array(lines), lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n")), 1)
    joined = docs.join(gone, F.col(f"`{id}`").eqNullSafe(F.col("_id")) & (F.xxhash64(body) == F.col("_hash")), "left")
    return joined.select(
        *own,
        F.when(F.col("_gone").isNull(), body).otherwise(kept).alias(text),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_lines_removed"),
    )
