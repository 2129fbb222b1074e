"""Route jobs against DuckDB (brute-force cross joins), plus small graphs and edge points."""

from __future__ import annotations

import heapq

import pytest

from ductile.operators.graph import shortest_path_lengths
from ductile.operators.spatial import nearest_join, radius_join
from ductile.plans import routes
from tests.oracle import assert_same_rows

CASES = [
    (routes.stops_within_radius, routes.STOPS_WITHIN_RADIUS_SQL, 9),
    (routes.routes_serving_homes, routes.ROUTES_SERVING_HOMES_SQL, 9),
    (routes.route_destination, routes.ROUTE_DESTINATION_SQL, 9),
    (routes.home_school_routes_job, routes.HOME_SCHOOL_ROUTES_SQL, 9),
    (routes.route_legs_job, routes.ROUTE_LEGS_SQL, 9),
    (routes.route_colors, routes.ROUTE_COLORS_SQL, 9),
    (routes.nearest_road_node, routes.NEAREST_ROAD_NODE_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, digits):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder, digits=digits)


def test_radius_edges_poles_and_seam(spark):
    pts = spark.createDataFrame([(1, 35.0, -97.0), (2, 89.9999, 10.0), (3, 0.0, 179.9999)],
                                "pid int, plat double, plon double")
    tg = spark.createDataFrame([
        (10, 35.0, -97.0), (11, 35.0044966, -97.0), (12, 35.0045, -97.0),
        (20, 89.9999, -170.0), (30, 0.0, -179.9999)], "tid int, latitude double, longitude double")
    got = sorted((r.pid, r.tid) for r in radius_join(pts, tg, 0.5, point_latlon=("plat", "plon")).collect())
    assert got == [(1, 10), (1, 11), (2, 20), (3, 30)]


def _dijkstra(edges, s):
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, w))
    dist = {s: 0.0}
    heap = [(0.0, s)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (dist[v], v))
    return dist


def test_shortest_paths_equal_dijkstra(spark):
    edges = [(1, 2, 4.0), (1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0), (3, 4, 2.0), (4, 1, 1.0), (5, 6, 1.0),
             (2, 4, 3.0), (4, 2, 0.5)]
    pairs = [(1, 4), (1, 1), (1, 6), (4, 3), (5, 6), (6, 5), (2, 1)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, length double")
    p = spark.createDataFrame(pairs, "src_node bigint, dst_node bigint")
    got = {(r.src_node, r.dst_node): r.total_length for r in shortest_path_lengths(p, e).collect()}
    for s, t in pairs:
        assert got[(s, t)] == _dijkstra(edges, s).get(t), (s, t)


def test_nearest_widens_until_found_and_breaks_ties(spark):
    nodes = spark.createDataFrame([(7, 35.0, -97.0), (3, 35.0, -97.0), (9, 36.0, -97.0)],
                                  "node_id bigint, node_lat double, node_lon double")
    pts = spark.createDataFrame([(35.0, -97.0), (35.9, -97.0), (10.0, -97.0)], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.node_id
           for r in nearest_join(pts, ["latitude", "longitude"], nodes).collect()}
    assert got == {(35.0, -97.0): 3, (35.9, -97.0): 9, (10.0, -97.0): 3}


@pytest.mark.parametrize("block", [7, 10_000])
def test_lengths_equal_dijkstra_for_any_blocks(spark, monkeypatch, block):
    import random
    monkeypatch.setattr("ductile.operators.graph.BLOCK_IDS", block)
    rnd = random.Random(3)
    edges = [(rnd.randrange(40), rnd.randrange(40), float(rnd.randrange(1, 20))) for _ in range(160)]
    pairs = [(rnd.randrange(40), rnd.randrange(45)) for _ in range(60)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, length double")
    p = spark.createDataFrame(pairs, "src_node bigint, dst_node bigint")
    a = {(r.src_node, r.dst_node): r.total_length for r in shortest_path_lengths(p, e).collect()}
    for s, t in pairs:
        want = 0.0 if s == t else _dijkstra(edges, s).get(t)
        assert a[(s, t)] == want, (s, t)


def test_leg_lengths_equal_dijkstra(spark, sf_dir):
    got = routes.route_leg_shortest_paths(spark, sf_dir).toPandas()
    roads = spark.read.parquet(f"{sf_dir}/road_segments.parquet").select("src", "dst", "length").toPandas()
    edges = list(roads.itertuples(index=False, name=None))
    stops = spark.read.parquet(f"{sf_dir}/bus_stops.parquet").toPandas()
    legs_per_route = stops.groupby("path_id").size().to_dict()
    assert len(got) == sum(legs_per_route.values())
    cache = {}
    for r in got.itertuples():
        if r.src_node != r.src_node or r.dst_node != r.dst_node or r.dst_node is None:
            continue
        s, t = int(r.src_node), int(r.dst_node)
        if s not in cache:
            cache[s] = _dijkstra(edges, s)
        want = cache[s].get(t)
        if want is None:
            assert r.total_length != r.total_length or r.total_length is None
        else:
            assert abs(r.total_length - want) < 1e-6, (r.path_id, r.leg_no)


def test_paths_follow_edges_and_match_lengths(spark):
    from ductile.operators.graph import shortest_paths_with_nodes
    edges = [(1, 2, 1.0), (2, 4, 1.0), (1, 3, 1.0), (3, 4, 1.0), (4, 5, 2.0), (5, 1, 1.0), (6, 7, 1.0)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, length double")
    p = spark.createDataFrame([(1, 4), (1, 5), (2, 2), (1, 7)], "src_node bigint, dst_node bigint")
    got = {(r.src_node, r.dst_node): (r.total_length, r.path) for r in shortest_paths_with_nodes(p, e).collect()}
    # Two equal ways into node 4: through 2 and through 3; the smaller predecessor wins.
    assert got[(1, 4)] == (2.0, [1, 2, 4])
    assert got[(1, 5)] == (4.0, [1, 2, 4, 5])
    assert got[(2, 2)] == (0.0, [2])
    assert got[(1, 7)] == (None, None)


def test_route_geometry_is_a_chain_of_segments(spark, sf_dir):
    geo = routes.route_geometry_job(spark, sf_dir).toPandas()
    roads = spark.read.parquet(f"{sf_dir}/road_segments.parquet").select("src", "dst").toPandas()
    edge_set = set(zip(roads["src"], roads["dst"]))
    lengths = routes.route_leg_shortest_paths(spark, sf_dir).toPandas()
    reachable = lengths[lengths["total_length"].notna()]
    legs = geo.groupby(["path_id", "leg_no"])
    assert len(legs) == len(reachable)
    for _, g in legs:
        nodes = list(g.sort_values("point_no")["node_id"])
        assert all((a, b) in edge_set for a, b in zip(nodes, nodes[1:]))
