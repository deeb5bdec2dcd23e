"""Station graph and stop network jobs; Louvain on graphs of known modularity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quaisense.operators.graph import nearest_station, route_purity
from quaisense.plans import graph as plans
from tests.conftest import assert_same_rows, duck

CASES = [
    (plans.station_lines, plans.STATION_LINES_SQL),
    (plans.station_vertices, plans.STATION_VERTICES_SQL),
    (plans.station_edges, plans.STATION_EDGES_SQL),
    (plans.station_graph, plans.STATION_GRAPH_SQL),
    (plans.graph_size, plans.GRAPH_SIZE_SQL),
    (plans.station_degree, plans.STATION_DEGREE_SQL),
    (plans.interchange_stations, plans.INTERCHANGE_STATIONS_SQL),
    (plans.undirected_stop_links, plans.UNDIRECTED_STOP_LINKS_SQL),
    (plans.stop_degrees, plans.STOP_DEGREES_SQL),
    (plans.edge_list_export, plans.EDGE_LIST_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(job(spark, data_dir), cols, rows)


def _clique_ring(n):
    pairs = []
    for c in range(n):
        nodes = [f"c{c:02d}n{i}" for i in range(5)]
        pairs += [(a, b) for a in nodes for b in nodes if a < b]
        pairs.append((nodes[0], f"c{(c + 1) % n:02d}n1"))
    return pairs


def _is_local_optimum(spark, pairs, partition) -> bool:
    """Brute force: no single node can raise Q by joining a neighbour's community."""
    comm = {r["node"]: r["community"] for r in partition.collect()}
    adj = {}
    for a, b in {tuple(sorted(p)) for p in pairs}:
        adj.setdefault(a, []).append(b)
        if a != b:
            adj.setdefault(b, []).append(a)
        else:
            adj[a].append(a)
    m = sum(1 for _ in {tuple(sorted(p)) for p in pairs})
    deg = {n: len(v) for n, v in adj.items()}
    tot = {}
    for n, c in comm.items():
        tot[c] = tot.get(c, 0) + deg[n]
    for n, nbrs in adj.items():
        k_to = {}
        for x in nbrs:
            if x != n:
                k_to[comm[x]] = k_to.get(comm[x], 0) + 1
        own = comm[n]
        stay = 2 * m * k_to.get(own, 0) - deg[n] * (tot[own] - deg[n])
        for c, k in k_to.items():
            if c != own and 2 * m * k - deg[n] * tot[c] > stay:
                return False
    return True


def test_no_stop_can_gain_by_moving(spark, sf_small):
    links = spark.read.parquet(f"{sf_small}/stop_links.parquet")
    pairs = [tuple(r) for r in links.select("source", "target").distinct().collect()]
    assert _is_local_optimum(spark, pairs, plans.louvain_communities(spark, sf_small))
    rows = plans.community_modularity(spark, sf_small).collect()
    assert sum(r["degree_sum"] for r in rows) == 2 * links.select(F.least("source", "target"), F.greatest("source", "target")).distinct().count()
    assert rows[0]["modularity"] == pytest.approx(sum(r["part"] for r in rows)) and rows[0]["modularity"] > 0.8


def test_community_summary_laws(spark, sf_small):
    summary = plans.community_summary(spark, sf_small)
    rows = summary.collect()
    nodes = spark.read.parquet(f"{sf_small}/stop_links.parquet")
    all_nodes = {r[0] for r in nodes.select(F.col("source")).union(nodes.select("target")).distinct().collect()}
    seen = []
    for r in rows:
        assert r["members"][0] == r["community"]
        assert r["n_nodes"] == len(r["members"])
        assert list(r["members"]) == sorted(r["members"])
        seen += r["members"]
    assert sorted(seen) == sorted(all_nodes)


def test_station_edges_symmetric_without_loops(spark, odd_dir):
    edges = plans.station_edges(spark, odd_dir)
    rows = {(r["source"], r["target"], r["line"]) for r in edges.collect()}
    assert all(s != t for s, t, _ in rows)
    assert rows == {(t, s, line) for s, t, line in rows}
    size = plans.graph_size(spark, odd_dir).first()
    assert size["n_edges"] == edges.count()


def test_route_purity(spark):
    links = [
        ("a", "b", "1"), ("b", "a", "1"), ("a", "b", "2"), ("b", "c", "2"), ("a", "a", "3"), ("b", "c", None),
        ("c", "x", "9"), ("x", "y", "7"), ("y", "x", "8"), ("p", "q", None),
    ]
    groups = {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "p": "p", "q": "p"}
    found = route_purity(
        spark.createDataFrame(links, "source string, target string, line string"),
        spark.createDataFrame(list(groups.items()), "node string, community string"),
    )
    assert sorted(map(tuple, found.collect())) == [("a", 4, "2", 2, 0.5), ("p", 0, None, 0, None), ("x", 2, "7", 1, 0.5)]


def test_community_route_purity_has_every_community(spark, sf_small):
    rows = plans.community_route_purity(spark, sf_small).collect()
    named = {r["community"] for r in plans.louvain_communities(spark, sf_small).collect()}
    assert len(rows) == len(named) and {r["community"] for r in rows} == named
    assert all(r["top_links"] <= r["links"] for r in rows)


def _by_breadth(pairs, stations):
    """Brute force: from each station, stop by stop."""
    near, best = {}, {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for start in sorted(set(stations) & set(near)):
        seen, ring, hops = {start}, {start}, 0
        while ring:
            for n in ring:
                best[n] = min(best.get(n, (hops, start)), (hops, start))
            ring, hops = {m for n in ring for m in near[n]} - seen, hops + 1
            seen |= ring
    return {n: (best[n][1], best[n][0]) if n in best else (None, None) for n in near}


def test_nearest_station_on_a_long_route(spark, scratch_dir):
    pairs = [("A", "B"), ("B", "C"), ("C", "B"), ("D", "E"), ("Z", "C"), ("s", "s")] + [(f"n{i}", f"n{i + 1}") for i in range(12)] + [("n0", "A")]
    stations = ["A", "Z", "s", "unlinked"]
    found = nearest_station(
        spark.createDataFrame(pairs, "source string, target string"),
        spark.createDataFrame([(s,) for s in stations], "station_name string"),
        scratch_dir,
    )
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _by_breadth(pairs, stations)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stop_station_access(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pairs = duck(data_dir, "SELECT source, target FROM stop_links")[1]
    stations = [r[0] for r in duck(data_dir, "SELECT station_name FROM stations")[1]]
    rows = plans.stop_station_access(spark, data_dir).collect()
    expected = _by_breadth(pairs, stations)
    assert len(rows) == len(expected)
    assert {r[0]: (r[1], r[2]) for r in rows} == expected
