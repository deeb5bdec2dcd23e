"""Structured Streaming jobs over the feed folder.

Gateways drop CSV files anywhere below a feed folder.  The jobs read new
files as they arrive with Spark's file source (each file is one row, so a
file's header travels with its lines) and parse lines with
:mod:`quaisense.sources.feed`.  The names of all files so far are kept in a
table beside the checkpoint, so a name that is sent again is ignored, also
after a restart, and nothing grows in memory.

Every micro-batch writes one folder named by its id, overwritten when the
batch is replayed: a restart from the checkpoint never loses or repeats rows.
Running results are such folders too.  Each holds the totals up to its batch,
made from those of the batch before it and the new readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaisense.functions.columns import alert_label, hour_of_day, is_alert, pollution_index
from quaisense.sources import feed
from quaisense.operators.models import LinearCO2Model, scoreable
from quaisense.sources.fs import exists, list_dirs, remove


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def read_feed_files(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of new feed files: ``file_name`` (path below the
    feed folder), ``arrived_at`` (file modification time) and ``value``
    (the whole text)."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    # Files that arrive late may carry old modification times; names tell what is new.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = _qualified(spark, feed_dir)
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return reader.load(feed_dir).select(
        F.substring(path, len(root) + 2, 1 << 30).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value",
    )


def classified_feed(files: DataFrame) -> DataFrame:
    """Lines of the files, classified (header, blank, loaded, malformed, rejected)."""
    return feed.classify(feed.file_lines(files))


def with_alerts(readings: DataFrame) -> DataFrame:
    """Hour, pollution index and alert label added to parsed feed readings."""
    idx = pollution_index()
    return readings.select(
        "file_name",
        "line_no",
        "reading_date",
        "time_text",
        "co2_ppm",
        "pm_ugm3",
        "noise_db",
        "humidity_pct",
        "station",
        "line",
        hour_of_day("time_text").alias("hour"),
        idx.alias("pollution_index"),
        alert_label(idx).alias("alert"),
    )


def newest_batch(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """Id of the newest complete micro-batch folder, or of the newest one ``before`` a batch."""
    ids = [int(d.removeprefix("batch=")) for d in list_dirs(spark, table_dir) if d.startswith("batch=")]
    for batch in sorted(ids, reverse=True):
        if (before is None or batch < before) and exists(spark, f"{table_dir}/batch={batch}/_SUCCESS"):
            return batch
    return None


def _read_before(spark: SparkSession, table_dir: str, batch_id: int, schema: str) -> DataFrame:
    """The newest folder before a batch, empty for the first one."""
    last = newest_batch(spark, table_dir, batch_id)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{table_dir}/batch={last}")


def _put(df: DataFrame, table_dir: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{table_dir}/batch={batch_id}")


def _new_files(files: DataFrame, names_dir: str, batch_id: int) -> DataFrame:
    """``files`` whose names no earlier batch had; their names are added to the table."""
    spark, names = files.sparkSession, files.select("file_name")
    if newest_batch(spark, names_dir, batch_id) is not None:
        seen = spark.read.schema("file_name string, batch long").parquet(names_dir).where(F.col("batch") < batch_id)
        names = names.join(seen, "file_name", "left_anti")
    _put(names, names_dir, batch_id)
    # Read back, the new names have a known size, and the texts of the files are not shuffled.
    return files.join(spark.read.schema("file_name string").parquet(f"{names_dir}/batch={batch_id}"), "file_name", "left_semi")


def _start(
    spark: SparkSession,
    feed_dir: str,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    trigger: dict | None,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Starts a query that hands the classified lines of new files to ``write``, with the batch id."""

    def each_batch(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        lines = classified_feed(_new_files(files, f"{checkpoint}/file_names", batch_id)).persist()
        write(lines, batch_id)
        lines.unpersist()
        files.unpersist()

    return (
        read_feed_files(spark, feed_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_ingest(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load new feed files into a typed readings table and a quarantine."""

    def write(lines: DataFrame, batch_id: int) -> None:
        _put(feed.bind_readings(lines), table_dir, batch_id)
        _put(feed.quarantine(lines), quarantine_dir, batch_id)

    return _start(spark, feed_dir, checkpoint, write, trigger, max_files_per_trigger)


def start_alert_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Label every loaded feed line with hour, index and alert (``OK`` lines
    included) and append it to the sink; bad files and lines go to the quarantine."""

    def write(lines: DataFrame, batch_id: int) -> None:
        _put(with_alerts(feed.bind_readings(lines)), sink_dir, batch_id)
        _put(feed.quarantine(lines), quarantine_dir, batch_id)

    return _start(spark, feed_dir, checkpoint, write, trigger, max_files_per_trigger)


def start_co2_scores(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    sink_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score the readings of every new file with a saved linear CO2 model.

    The model is loaded once, when the stream starts, and never fitted here.
    """
    model = LinearCO2Model.load(spark, model_dir)

    def write(lines: DataFrame, batch_id: int) -> None:
        scored = model.transform(scoreable(feed.bind_readings(lines)))
        _put(scored.select("file_name", "line_no", "station", "co2_ppm", "prediction"), sink_dir, batch_id)

    return _start(spark, feed_dir, checkpoint, write, trigger, max_files_per_trigger)


STATION_TOTALS = "station string, readings long, alerts long, co2_avg double, co2_sum double, co2_values long"


def station_stats(readings: DataFrame) -> DataFrame:
    """Readings, alerts and mean CO2 per station value (null is its own group),
    with the sum and number of CO2 values, by which two results add up."""
    parts = readings.select(
        "station",
        F.lit(1).cast("long").alias("readings"),
        is_alert(pollution_index()).cast("long").alias("alerts"),
        F.col("co2_ppm").alias("co2_sum"),
        F.col("co2_ppm").isNotNull().cast("long").alias("co2_values"),
    )
    return _station_sums(parts)


def _station_sums(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("station").agg(*[F.sum(c).alias(c) for c in ("readings", "alerts", "co2_sum", "co2_values")])
    mean = F.when(F.col("co2_values") > 0, F.col("co2_sum") / F.col("co2_values"))
    return sums.select("station", "readings", "alerts", mean.alias("co2_avg"), "co2_sum", "co2_values")


def start_station_stats(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-station statistics; each micro-batch writes the complete
    result as a new version folder (see :func:`read_latest`)."""

    def write(lines: DataFrame, batch_id: int) -> None:
        before = _read_before(spark, table_dir, batch_id, STATION_TOTALS)
        _put(_station_sums(before.unionByName(station_stats(feed.bind_readings(lines)))), table_dir, batch_id)

    return _start(spark, feed_dir, checkpoint, write, trigger, max_files_per_trigger)


HOURLY_COUNTS = "station string, hour_start timestamp_ntz, readings long, alerts long"
OPEN_HOURS = 48


def hourly_alerts(readings: DataFrame) -> DataFrame:
    """Readings and alerts per station and hour of measurement; readings
    without a date or a valid hour are left out."""
    hour = F.expr("cast(reading_date as timestamp_ntz) + make_dt_interval(0, hour)")
    timed = readings.withColumn("hour", hour_of_day("time_text")).withColumn("hour_start", hour)
    counts = timed.where("hour_start is not null").groupBy("station", "hour_start")
    return counts.agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_alert(pollution_index())).alias("alerts"))


def _hourly_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("station", "hour_start").agg(F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts"))


def _feed_time(lines: DataFrame):
    """The hour that the feed has reached: the latest of its files' median hours.

    A few readings dated far ahead in a file do not move it.
    """
    hours = feed.bind_readings(lines).withColumn("hour", hour_of_day("time_text"))
    at = F.unix_date("reading_date").cast("long") * 24 + F.col("hour")
    return hours.groupBy("file_name").agg(F.percentile_approx(at, 0.5).alias("at")).agg(F.max("at")).first()[0]


def start_hourly_alerts(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    checkpoint: str,
    open_hours: int = OPEN_HOURS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert counts per station and hour of measurement (see :func:`read_hourly_alerts`).

    The last ``open_hours`` hours of measurement are the running state: each
    batch adds its readings to their counts.  Older hours leave the state and
    are stored for good; readings that come later still are stored beside
    them and add to their counts.  So do hours dated ahead of the feed.
    """
    made: list[str] = []

    def write(lines: DataFrame, batch_id: int) -> None:
        last = newest_batch(spark, table_dir, batch_id)
        schema = f"{HOURLY_COUNTS}, open boolean, feed_hour long"
        state = spark.createDataFrame([], schema)
        if last is not None:
            state = spark.read.schema(schema).parquet(f"{table_dir}/batch={last}").where("open")
        reached = [h for h in (state.agg(F.max("feed_hour")).first()[0], _feed_time(lines)) if h is not None]
        feed_hour = F.lit(max(reached, default=None)).cast("long")
        counts = _hourly_sums(state.select("station", "hour_start", "readings", "alerts").unionByName(hourly_alerts(feed.bind_readings(lines))))
        behind = feed_hour - (F.unix_date(F.col("hour_start").cast("date")) * 24 + F.hour("hour_start"))
        recent = F.coalesce(behind.between(0, open_hours - 1), F.lit(False))
        _put(counts.withColumn("feed_hour", feed_hour).withColumn("open", recent), table_dir, batch_id, "open")
        # The state before the last one is needed no more, not even to replay this batch.
        made.append(f"{table_dir}/batch={batch_id}/open=true")
        while len(made) > 2:
            remove(spark, made.pop(0))

    return _start(spark, feed_dir, checkpoint, write, trigger, max_files_per_trigger)


def read_hourly_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``station``, ``hour_start``, ``readings`` and ``alerts`` of all hours so far:
    the stored counts of every batch and the state of the newest."""
    newest = newest_batch(spark, table_dir)
    if newest is None:
        return spark.createDataFrame([], HOURLY_COUNTS)
    parts = spark.read.schema(f"{HOURLY_COUNTS}, batch long, open boolean").parquet(table_dir)
    return _hourly_sums(parts.where((F.col("batch") <= newest) & (~F.col("open") | (F.col("batch") == newest))))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All micro-batch folders of an append sink as one table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_dir).drop("batch")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest micro-batch folder of a running result."""
    return spark.read.parquet(f"{table_dir}/batch={newest_batch(spark, table_dir)}")


def run_until_idle(query: StreamingQuery, timeout_s: float = 3600) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
