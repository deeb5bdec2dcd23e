"""The station graph built from observed (station, line) pairs, and the
undirected stop network.

Graphs are plain DataFrames: a vertex table ``(vertex_id, station)`` and an
edge table ``(source, target, line)``.  All names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaisense.operators.joins import broadcast_if_small


def station_lines(readings: DataFrame) -> DataFrame:
    """Distinct (station, line) pairs observed with both values present."""
    return (
        readings.where(F.col("station").isNotNull() & F.col("line").isNotNull())
        .select("station", "line")
        .distinct()
    )


def dense_ids(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2, ... in ascending ``order_col``.

    Distributed: rows are range-partitioned and sorted, each row gets its
    position inside its partition, the (checkpointed) result is counted per
    partition, and the running total of those counts - one row per
    partition - gives every partition its offset.  No task ever sees more
    than its own range.
    """
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def station_vertices(readings: DataFrame) -> DataFrame:
    """Distinct non-null stations numbered densely from 0 in code-point order."""
    names = readings.where(F.col("station").isNotNull()).select("station").distinct()
    return dense_ids(names, "station", "vertex_id").select("vertex_id", "station")


def station_edges(readings: DataFrame) -> DataFrame:
    """One directed edge per ordered pair of different stations observed on
    the same line, labelled with the line.

    Each line's stations form a complete directed graph by definition, so
    the output has sum k(k-1) rows for k stations per line; the equi-join on
    ``line`` runs on the distinct pairs, never on raw readings.
    """
    pairs = station_lines(readings)
    a = pairs.select(F.col("station").alias("source"), "line")
    b = pairs.select(F.col("station").alias("target"), "line")
    return a.join(b, "line").where(F.col("source") != F.col("target")).select("source", "target", "line")


def station_graph(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertex table and edge table with resolved vertex ids.

    Returns ``(vertices, edges)``; ``edges`` has
    ``source, target, line, source_id, target_id``.
    """
    vertices = station_vertices(readings).checkpoint()
    edges = station_edges(readings)
    src = vertices.select(F.col("station").alias("source"), F.col("vertex_id").alias("source_id"))
    dst = vertices.select(F.col("station").alias("target"), F.col("vertex_id").alias("target_id"))
    return vertices, edges.join(src, "source").join(dst, "target").select(
        "source", "target", "line", "source_id", "target_id"
    )


def graph_size(readings: DataFrame) -> DataFrame:
    """Number of stations and of directed edges.

    The edge count is sum k(k-1) over lines with k observed stations, so it
    is computed from per-line counts without building the edges.
    """
    n_vertices = readings.where(F.col("station").isNotNull()).agg(
        F.count_distinct("station").alias("n_vertices")
    )
    per_line = station_lines(readings).groupBy("line").agg(F.count(F.lit(1)).alias("k"))
    n_edges = per_line.agg(F.coalesce(F.sum(F.col("k") * (F.col("k") - 1)), F.lit(0)).cast("bigint").alias("n_edges"))
    return n_vertices.crossJoin(n_edges)


def station_degree(readings: DataFrame) -> DataFrame:
    """Per station: observed lines and distinct other stations sharing a line.

    Stations with the same set of lines have the same neighbours, so sets of
    lines are paired, not stations: a line with k stations costs as many pairs
    as it has different sets, instead of k(k-1).
    """
    stations = readings.where(F.col("station").isNotNull()).select("station").distinct()
    on_lines = station_lines(readings).groupBy("station").agg(F.array_sort(F.collect_list("line")).alias("line_set"))
    sets = on_lines.groupBy("line_set").agg(F.count(F.lit(1)).alias("members"))
    by_line = sets.select("line_set", "members", F.explode("line_set").alias("line"))
    neighbours = (
        by_line.select("line_set", "line")
        .join(by_line.select(F.col("line_set").alias("other_set"), "members", "line"), "line")
        .select("line_set", "other_set", "members")
        .distinct()
        .groupBy("line_set")
        .agg((F.sum("members") - 1).alias("neighbours"))
    )
    return (
        stations.join(on_lines.join(neighbours, "line_set"), "station", "left")
        .select(
            "station",
            F.coalesce(F.array_size("line_set"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
        )
    )


def interchange_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations observed on two or more lines, with the network's lines."""
    observed = (
        station_lines(readings)
        .groupBy("station")
        .agg(F.array_sort(F.collect_list("line")).alias("observed_lines"))
        .where(F.size("observed_lines") >= 2)
    )
    network = broadcast_if_small(
        stations.select(F.col("station_name").alias("station"), F.col("lines").alias("network_lines"))
    )
    return observed.join(network, "station", "left").select("station", "observed_lines", "network_lines")


def undirected_links(links: DataFrame) -> DataFrame:
    """One edge per unordered pair of stop names; ``line`` is the smallest
    non-null route label of the pair's rows (a label, not a weight)."""
    a = F.least("source", "target")
    b = F.greatest("source", "target")
    return links.groupBy(a.alias("node_a"), b.alias("node_b")).agg(F.min("line").alias("line"))


def stop_degrees(links: DataFrame) -> DataFrame:
    """Per stop: distinct other stops linked in either direction, and
    distinct route labels touching it."""
    ends = links.select(F.col("source").alias("node"), F.col("target").alias("other"), "line").unionByName(
        links.select(F.col("target").alias("node"), F.col("source").alias("other"), "line")
    )
    return ends.groupBy("node").agg(
        F.count_distinct(F.when(F.col("other") != F.col("node"), F.col("other"))).alias("degree"),
        F.count_distinct("line").alias("routes"),
    )


def route_purity(links: DataFrame, partition: DataFrame) -> DataFrame:
    """How well communities follow routes: per community of ``partition``
    (``node``, ``community``) its links, its most common route and that
    route's share of the links.

    A link is an unordered pair of stops on one route.  Links between
    communities and rows without a route do not count.
    """
    a, b = F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")
    routed = links.where(F.col("line").isNotNull()).select(a, b, "line").distinct()
    ends = [partition.select(F.col("node").alias(end), F.col("community").alias(f"of_{end}")) for end in ("a", "b")]
    inside = routed.join(ends[0], "a").join(ends[1], "b").where(F.col("of_a") == F.col("of_b"))
    per_line = inside.groupBy(F.col("of_a").alias("community"), "line").agg(F.count(F.lit(1)).alias("n"))
    top = per_line.groupBy("community").agg(
        F.sum("n").alias("links"), F.min(F.struct((-F.col("n")).alias("minus_n"), "line")).alias("top")
    )
    none, top_links = F.lit(0).cast("long"), -F.col("top.minus_n")
    return partition.select("community").distinct().join(top, "community", "left").select(
        "community",
        F.coalesce("links", none).alias("links"),
        F.col("top.line").alias("top_line"),
        F.coalesce(top_links, none).alias("top_links"),
        (top_links / F.col("links")).alias("purity"),
    )


def nearest_station(links: DataFrame, stations: DataFrame, out_dir: str) -> DataFrame:
    """For every stop the nearest station by number of links, and that number.

    Searches from all stations at once, one distance after the other.  The
    neighbours of the stops at one distance are at that distance or one more
    or less, so a step looks only at the last two and not at all stops found.
    Every distance is written below ``out_dir``; only whether it is empty
    reaches the driver.  Equally near stations go by name; stops without a
    path to a station have nulls.
    """
    spark = links.sparkSession
    there = links.select(F.col("source").alias("node"), F.col("target").alias("next"))
    both = there.union(links.select("target", "source")).distinct()
    both.write.parquet(f"{out_dir}/links")
    both = spark.read.parquet(f"{out_dir}/links")
    stops = both.select("node").distinct()

    def kept(found: DataFrame, hops: int) -> DataFrame:
        path = f"{out_dir}/found/hops={hops}"
        found.write.parquet(path)
        return spark.read.parquet(path)

    names = stations.select(F.col("station_name").alias("node")).distinct()
    last = kept(stops.join(names, "node", "left_semi").select("node", F.col("node").alias("nearest_station")), 0)
    before, hops = last.limit(0), 0
    while not last.isEmpty():
        hops += 1
        reached = both.join(last, "node").groupBy(F.col("next").alias("node")).agg(F.min("nearest_station").alias("nearest_station"))
        known = last.select("node").union(before.select("node"))
        before, last = last, kept(reached.join(known, "node", "left_anti"), hops)
    schema = "node string, nearest_station string, hops int"
    found = spark.read.schema(schema).parquet(f"{out_dir}/found")
    return stops.join(found, "node", "left").select("node", "nearest_station", "hops")
