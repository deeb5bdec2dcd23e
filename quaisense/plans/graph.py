"""Graph jobs: the station graph from the readings, the stop network, and
community detection on both."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaisense.operators import graph
from quaisense.operators import louvain as louvain_ops
from quaisense.operators.louvain import LouvainResult, louvain, simple_graph
from quaisense.plans.common import source_fingerprint
from quaisense.session import job_dir
from quaisense.sources.csv_io import load_edges, write_edge_list
from quaisense.sources.tables import air_readings, stations, stop_links, table_path

log = logging.getLogger(__name__)

_PAIRS_SQL = "SELECT DISTINCT station, line FROM air_readings WHERE station IS NOT NULL AND line IS NOT NULL"
_EDGES_SQL = (
    f"WITH p AS ({_PAIRS_SQL}) SELECT a.station AS source, b.station AS target, a.line AS line "
    "FROM p a JOIN p b ON a.line = b.line AND a.station <> b.station"
)

STATION_LINES_SQL = _PAIRS_SQL
STATION_VERTICES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY station) - 1 AS BIGINT) AS vertex_id, station "
    "FROM (SELECT DISTINCT station FROM air_readings WHERE station IS NOT NULL)"
)
STATION_EDGES_SQL = _EDGES_SQL
STATION_GRAPH_SQL = (
    f"WITH e AS ({_EDGES_SQL}), v AS ({STATION_VERTICES_SQL}) "
    "SELECT e.source, e.target, e.line, s.vertex_id AS source_id, t.vertex_id AS target_id "
    "FROM e JOIN v s ON e.source = s.station JOIN v t ON e.target = t.station"
)
EDGE_LIST_EXPORT_SQL = _EDGES_SQL
GRAPH_SIZE_SQL = (
    "SELECT (SELECT count(DISTINCT station) FROM air_readings) AS n_vertices, "
    f"(SELECT count(*) FROM ({_EDGES_SQL})) AS n_edges"
)
STATION_DEGREE_SQL = f"""
WITH s AS (SELECT DISTINCT station FROM air_readings WHERE station IS NOT NULL),
p AS ({_PAIRS_SQL}), e AS ({_EDGES_SQL})
SELECT s.station,
       (SELECT count(*) FROM p WHERE p.station = s.station) AS lines,
       (SELECT count(DISTINCT target) FROM e WHERE e.source = s.station) AS neighbours
FROM s
"""
INTERCHANGE_STATIONS_SQL = f"""
SELECT o.station, o.observed_lines, st.lines AS network_lines
FROM (SELECT station, list_sort(list(line)) AS observed_lines FROM ({_PAIRS_SQL}) GROUP BY station
      HAVING count(*) >= 2) o
LEFT JOIN stations st ON st.station_name = o.station
"""
UNDIRECTED_STOP_LINKS_SQL = """
SELECT least(source, target) AS node_a, greatest(source, target) AS node_b, min(line) AS line
FROM stop_links GROUP BY 1, 2
"""
STOP_DEGREES_SQL = """
WITH ends AS (SELECT source AS node, target AS other, line FROM stop_links
              UNION ALL SELECT target, source, line FROM stop_links)
SELECT node, count(DISTINCT other) FILTER (WHERE other <> node) AS degree, count(DISTINCT line) AS routes
FROM ends GROUP BY node
"""


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observed (station, line) pairs."""
    return graph.station_lines(air_readings(spark, data_dir))


def station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the readings numbered from 0 in name order."""
    return graph.station_vertices(air_readings(spark, data_dir))


def station_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges between stations observed on the same line."""
    return graph.station_edges(air_readings(spark, data_dir))


def station_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station graph: writes ``vertices`` and ``edges`` tables below
    ``out_dir`` (default: a fresh folder below the shared folder) and returns
    the edges with vertex ids."""
    out = out_dir or job_dir(spark, "station_graph")
    vertices, edges = graph.station_graph(air_readings(spark, data_dir))
    vertices.write.parquet(f"{out}/vertices")
    edges.write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stations and directed edges of the station graph."""
    return graph.graph_size(air_readings(spark, data_dir))


def station_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed lines and neighbouring stations per station."""
    return graph.station_degree(air_readings(spark, data_dir))


def interchange_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations observed on two or more lines, with the network's lines."""
    return graph.interchange_stations(air_readings(spark, data_dir), stations(spark, data_dir))


def undirected_stop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop network as a simple undirected graph."""
    return graph.undirected_links(stop_links(spark, data_dir))


def stop_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and route count of every stop."""
    return graph.stop_degrees(stop_links(spark, data_dir))


def edge_list_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station graph's edges as a UTF-16 CSV edge list and read it back."""
    out = out_dir or job_dir(spark, "edge_list")
    write_edge_list(graph.station_edges(air_readings(spark, data_dir)), out)
    return load_edges(spark, out)


def _communities(links: DataFrame) -> LouvainResult:
    result = louvain(simple_graph(links))
    log.info("modularity %.6f (%d rounds)", result.modularity, result.rounds)
    return result


_stop_partitions: dict[tuple[str, str, str], LouvainResult] = {}
_stop_lock = threading.Lock()


def stop_network_communities(spark: SparkSession, data_dir: str) -> LouvainResult:
    """Louvain result for the stop network, computed once per session and
    source version (the partition is a written table, so later jobs such as
    :func:`community_summary` read it instead of running Louvain again)."""
    src = table_path(data_dir, "stop_links")
    key = (spark.sparkContext.applicationId, src, source_fingerprint(spark, src))
    with _stop_lock:
        if key not in _stop_partitions:
            links = stop_links(spark, data_dir).select(
                F.col("source").cast("string"), F.col("target").cast("string"), F.col("line").cast("string")
            )
            _stop_partitions[key] = _communities(links)
    return _stop_partitions[key]


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Louvain communities of the stop network; :func:`community_modularity` reports their modularity."""
    return stop_network_communities(spark, data_dir).partition


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Louvain communities of the station graph built from the readings."""
    return _communities(graph.station_edges(air_readings(spark, data_dir))).partition


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sorted members of each stop-network community."""
    partition = stop_network_communities(spark, data_dir).partition
    return partition.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.array_sort(F.collect_list("node")).alias("members")
    )


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the stop network's communities, and each one's part in it."""
    partition = stop_network_communities(spark, data_dir).partition
    return louvain_ops.community_modularity(simple_graph(stop_links(spark, data_dir)), partition)


def community_route_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each stop-network community's links that its most common route has."""
    return graph.route_purity(stop_links(spark, data_dir), stop_network_communities(spark, data_dir).partition)


def stop_station_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station of every stop and the fewest links to it."""
    return graph.nearest_station(stop_links(spark, data_dir), stations(spark, data_dir), job_dir(spark, "station_access"))
