"""Road index and commutes against plain searches over all roads."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pytest

from ductile.functions.scalar import haversine_km_py
from ductile.plans import commute
from ductile.plans.routes import leg_endpoints


def search(ahead, start, inside=None):
    best, queue = {start: 0.0}, [(0.0, start)]
    while queue:
        d, node = heapq.heappop(queue)
        for following, length in ahead[node]:
            if (inside is None or following in inside) and d + length < best.get(following, math.inf):
                best[following] = d + length
                heapq.heappush(queue, (d + length, following))
    return best


@pytest.fixture(scope="module")
def city(spark, odd_dir):
    tables = {n: spark.read.parquet(f"{odd_dir}/{n}.parquet").cache() for n in ("homes", "bus_stops", "schools", "road_segments")}
    at, ahead, behind = {}, defaultdict(list), defaultdict(list)
    for r in tables["road_segments"].collect():
        for node, place in ((r.src, (r.src_lat, r.src_lon)), (r.dst, (r.dst_lat, r.dst_lon))):
            at.setdefault(node, set()).add(place)
        ahead[r.src].append((r.dst, r.length))
        behind[r.dst].append((r.src, r.length))
    return tables, at, ahead, behind


@pytest.fixture(scope="module")
def index(city, tmp_path_factory):
    return commute.store_index(city[0]["road_segments"], str(tmp_path_factory.mktemp("roads") / "index")).cache()


def test_index_holds_the_ways_inside_cells(city, index):
    _, at, ahead, behind = city
    cell = {n: tuple(math.floor(50 * c) for c in min(places)) for n, places in at.items()}
    border = {n for n in at if any(cell[m] != cell[n] for m, _ in ahead[n] + behind[n])}
    members = defaultdict(set)
    for n, c in cell.items():
        members[c].add(n)
    expected = {(a, b): d for a in border for b, d in search(ahead, a, members[cell[a]]).items() if b in border and b != a}
    found = {(r.from_node, r.to_node): r for r in index.collect()}
    assert found.keys() == expected.keys() and len(found) == index.count()
    assert all(r.length_m == pytest.approx(expected[k]) and (r.cell_lat, r.cell_lon) == cell[k[0]] for k, r in found.items())


def test_commutes_equal_plain_searches(city, index):
    tables, at, ahead, behind = city
    homes, stops, schools, roads = (tables[n] for n in ("homes", "bus_stops", "schools", "road_segments"))
    snapped = {}

    def snap(*place):
        if place not in snapped:
            snapped[place] = min((haversine_km_py(*place, *p), n) for n, places in at.items() for p in places)[1]
        return snapped[place]

    legs = {(r.path_id, r.leg_no): (snap(r.from_lat, r.from_lon), snap(r.to_lat, r.to_lon) if r.to_lat is not None else None)
            for r in leg_endpoints(stops, schools).collect()}
    reach = {s: search(ahead, s) for s in {s for s, _ in legs.values()}}
    length = {k: reach[s].get(t) for k, (s, t) in legs.items()}
    found = {(r.path_id, r.leg_no): r.total_length for r in commute.leg_lengths(stops, schools, roads, index).collect()}
    assert found == {k: v if v is None else pytest.approx(v) for k, v in length.items()}

    routes = defaultdict(list)
    for r in stops.orderBy("path_id", "stop_seq", "latitude", "longitude").collect():
        routes[r.path_id].append(r)
    places = sorted({(r.house_id, r.latitude, r.longitude) for r in homes.collect() if None not in (r.latitude, r.longitude)})[:40]
    chosen = homes.where(homes.house_id.isin([p[0] for p in places]))
    got = {(r.house_id, r.latitude, r.longitude, r.path_id): r for r in commute.commutes(chosen, stops, schools, roads, index).collect()}
    seen = 0
    for place in places:
        walk = search(ahead, snap(*place[1:]))
        for path, route in routes.items():
            if all(haversine_km_py(*place[1:], s.latitude, s.longitude) > 0.5 for s in route):
                assert (*place, path) not in got
                continue
            seen += 1
            row = got[*place, path]
            options = [(walk[n], i) for i, s in enumerate(route) if (n := snap(s.latitude, s.longitude)) in walk]
            assert row.school_id == route[-1].school_id
            if not options:
                assert (row.board_seq, row.walk_m, row.ride_m) == (None, None, None)
                continue
            least = min(options)[0]
            i = max(i for d, i in options if d < least + 1e-6)
            rest = [length[path, k + 1] for k in range(i, len(route))]
            assert (row.board_seq, row.walk_m) == (route[i].stop_seq, pytest.approx(least))
            assert row.ride_m == (None if None in rest else pytest.approx(sum(rest)))
    assert seen > 20
