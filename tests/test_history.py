"""Stock by local hour, long-term fixes and van runs against plain replays.  Rows made here are made up for the test."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from dockwise.operators import history, routes
from dockwise.plans import jobs
from dockwise.plans.model import Model
from dockwise.sources.tables import HISTORY_SCHEMA, NETWORKS_SCHEMA
from tests.compare import data_dir

UTC = dt.timezone.utc


def test_repeated_autumn_hour_is_one_hour(spark):
    nets = spark.createDataFrame([("n", "N", "Europe/Dublin", 0.0, 0.0, ["en"], "u", 300)], NETWORKS_SCHEMA)
    at = lambda h, m=0: dt.datetime(2026, 10, 25, h, m, tzinfo=UTC)
    # Local 00:00, then 01:00 twice, then 02:00.
    old = [("n", dt.datetime(2026, 10, 24, 23, 5, tzinfo=UTC), "a", 9, 1), ("n", at(0, 5), "a", 4, 6), ("n", at(1, 5), "a", 6, 4),
           ("n", at(1, 5), "a", 6, 4), ("n", at(2, 5), "a", 1, 9), ("n", at(4, 5), "a", 5, 5)]
    new = [("n", at(2, 5), "a", -1, 9), ("n", at(1, 1), "a", 0, 0)]
    got = history.stock_history(spark.createDataFrame(old, HISTORY_SCHEMA), spark.createDataFrame(new, HISTORY_SCHEMA), nets)
    assert [(r.snapshot_hour_local.hour, r.num_bikes_available, r.bikes_change) for r in got.orderBy("snapshot_ts").collect()] == [
        (0, 9, None), (1, 6, -3), (2, None, None), (4, 5, None)]


def replay(capacity, days, start):
    outages = 0
    for changes in days:
        bikes = start
        for c in changes:
            bikes = min(max(bikes + c, 0), capacity)
            outages += bikes in (0, capacity)
    return outages


def test_best_start_equals_a_replay_of_every_start(spark):
    rng = random.Random(8)
    stations = {f"s{i}": (rng.randint(1, 12), [[rng.randint(-6, 6) for _ in range(rng.randint(1, 24))] for _ in range(rng.randint(1, 5))])
                for i in range(60)}
    stations["still"] = (5, [[0, 0]])
    rows = [("n", s, cap, day) for s, (cap, days) in stations.items() for day in days]
    got = history.best_starts(spark.createDataFrame(rows, "network_id string, station_id string, capacity int, changes array<int>"))
    found = {r.station_id: (r.outage_hours_best, r.best_start_bikes) for r in got.collect()}
    assert found == {s: min((replay(cap, days, start), start) for start in range(cap + 1)) for s, (cap, days) in stations.items()}


def test_long_term_fixes(spark):
    root = data_dir("sf0.001")
    m = Model(spark, root)
    rows = m.stock.filter("bikes_change is not null").orderBy("snapshot_hour_local").collect()
    dim = {(r.network_id, r.station_id): r for r in m.dim.collect()}
    days, out = {}, {}
    for r in rows:
        key = (r.network_id, r.station_id)
        if key in dim and (dim[key].capacity or 0) > 0:
            days.setdefault(key, {}).setdefault(r.snapshot_hour_local.date(), []).append(r.bikes_change)
            out[key] = out.get(key, 0) + (r.num_bikes_available == 0 or r.num_docks_available == 0)
    want = {}
    for key, of in days.items():
        cap = dim[key].capacity
        best, start = min((replay(cap, of.values(), s), s) for s in range(cap + 1))
        fix = "none" if not out[key] else "rebalance" if 2 * best <= out[key] else "capacity"
        rank = 1 + sum(k[0] == key[0] and (-out[k], k[1]) < (-out[key], key[1]) for k in days)
        want[key] = (rank, dim[key].name, cap, sum(map(len, of.values())), out[key], start, best, fix)
    got = {tuple(r[k] for k in ("network_id", "station_id")): (
        r["rank"], r["name"], r.capacity, r.hours, r.outage_hours, r.best_start_bikes, r.outage_hours_best, r.fix)
        for r in jobs.long_term_fixes(spark, root).collect()}
    assert got == want
    assert {w[-1] for w in want.values()} >= {"capacity", "rebalance"}


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_routes_visit_the_nearest_stop_next(spark):
    rng = random.Random(9)
    places = {f"s{i}": (53.3 + rng.randint(0, 9) / 500, -6.2 + rng.randint(0, 9) / 500) for i in range(24)}
    at = dt.datetime(2026, 10, 25, tzinfo=UTC)
    moves = [("n", at, f"s{r}", f"s{d}", rng.randint(1, 9)) for d in range(4) for r in rng.sample(range(4, 24), 2 + 6 * d)]
    dim = spark.createDataFrame([("n", s, *p) for s, p in places.items()], "network_id string, station_id string, lat double, lon double")
    plan = spark.createDataFrame(moves, "network_id string, snapshot_ts timestamp, receiver_station_id string, donor_station_id string, suggested_bikes_to_move int")
    got = routes.rebalance_routes(plan, dim).orderBy("donor_station_id", "stop").collect()
    assert sorted((r.receiver_station_id, r.donor_station_id, r.bikes_dropped) for r in got) == sorted(m[2:] for m in moves)
    for donor in {m[3] for m in moves}:
        here, left = places[donor], {m[2]: m[4] for m in moves if m[3] == donor}
        for k, r in enumerate(r for r in got if r.donor_station_id == donor):
            assert r.stop == k + 1
            nearest = min(left, key=lambda s: (round(km(here, places[s]), 9), s))
            assert math.isclose(r.leg_km, km(here, places[r.receiver_station_id]), abs_tol=1e-9)
            assert math.isclose(r.leg_km, km(here, places[nearest]), abs_tol=1e-9)
            here = places[r.receiver_station_id]
            del left[r.receiver_station_id]
            assert r.bikes_left == sum(left.values())


def test_routes_carry_the_suggested_moves(spark):
    root = data_dir("sf0.001")
    pairs = ["network_id", "snapshot_ts", "donor_station_id", "receiver_station_id"]
    moves = jobs.rebalance_moves(spark, root).select(*pairs, F.col("suggested_bikes_to_move").alias("bikes_dropped"))
    runs = jobs.rebalance_routes(spark, root)
    assert runs.count() > 0
    assert moves.exceptAll(runs.select(*pairs, "bikes_dropped")).count() == 0
    assert runs.groupBy("network_id", "donor_station_id").agg(F.min("bikes_left").alias("left")).filter("left <> 0").count() == 0
