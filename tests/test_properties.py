"""Properties: greedy plan equals a plain loop, streams equal batch loads, writes are idempotent.

Random instances and landing folders are made up for the tests.
"""

import datetime as dt
import math
import os
import random
import tempfile

from dockwise.operators import areas
from dockwise.sources import loads
from dockwise.sources.tables import DOCS_SCHEMA, table_path
from dockwise.streaming import feeds as sfeeds
from tests.compare import data_dir

UTC = dt.timezone.utc


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def check_plan(plan, receivers, donors, max_km=2.0):
    """Walk the plan in rank order: nobody skips a nearer donor with stock or stays short beside one."""
    left = {d["id"]: d["movable"] for d in donors}
    for r in receivers:
        got = {d: n for (to, d), n in plan.items() if to == r["id"]}
        km = {d["id"]: haversine(r["lat"], r["lon"], d["lat"], d["lon"]) for d in donors if d["id"] != r["id"]}
        assert all(km[d] <= max_km and 0 < n <= left[d] for d, n in got.items())
        assert sum(got.values()) <= r["need"]
        for d, n in got.items():
            left[d] -= n
        reach = max_km if sum(got.values()) < r["need"] else max((km[d] for d in got), default=0)
        assert not [d for d in km if km[d] < reach and left[d] > 0]


def land(spark, docs, folder, parts):
    """Write documents as several landing files, in doc_id order."""
    rows = docs.orderBy("doc_id").collect()
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], DOCS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/part={i // size:03d}")


def test_stream_equals_batch_with_restart(spark):
    root = data_dir("sf0.001")
    docs = spark.read.schema(DOCS_SCHEMA).parquet(table_path(root, "feed_docs"))
    scratch = tempfile.mkdtemp(prefix="dockwise-stream-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = docs.orderBy("doc_id").collect()
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], DOCS_SCHEMA)
    second = spark.createDataFrame(rows[half:], DOCS_SCHEMA)
    land(spark, first, os.path.join(landing, "a"), 3)
    stores = loads.StationStores.at(spark, os.path.join(scratch, "stream"),
                                    table_path(root, "info_snapshots"),
                                    table_path(root, "status_snapshots"))
    ckpt = os.path.join(scratch, "ckpt")
    stream = sfeeds.read_docs_stream(spark, landing + "/*/*/*.parquet", max_files_per_trigger=1)
    sfeeds.stream_station_feeds(stream, stores, ckpt).awaitTermination()
    land(spark, second, os.path.join(landing, "b"), 4)
    stream = sfeeds.read_docs_stream(spark, landing + "/*/*/*.parquet", max_files_per_trigger=2)
    sfeeds.stream_station_feeds(stream, stores, ckpt).awaitTermination()
    streamed = stores.status.stored().drop("ingested_at")
    assert streamed.count() > 0

    batch_stores = loads.StationStores.at(spark, os.path.join(scratch, "batch"),
                                          table_path(root, "info_snapshots"),
                                          table_path(root, "status_snapshots"))
    batch = loads.load_station_docs(docs, batch_stores)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    # A rerun over the same documents adds nothing.
    assert loads.load_station_docs(docs, batch_stores).count() == 0


def test_forecast_log_is_idempotent(spark):
    root = data_dir("sf0.001")
    docs = spark.read.schema(DOCS_SCHEMA).parquet(table_path(root, "feed_docs"))
    log = loads.ForecastLog(spark, tempfile.mkdtemp(prefix="dockwise-fc-"),
                            table_path(root, "forecast_points"))
    log.append_versions(docs)
    once = loads.current_forecast(log.read())
    assert log.append_versions(docs).count() == 0
    twice = loads.current_forecast(log.read())
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_grid_centre_search_equals_brute_force(spark):
    from dockwise.operators.areas import _nearest_centre

    rng = random.Random(5)
    g = 1.0
    pts, centres = [], []
    for i in range(400):
        x, y = rng.uniform(-6, 6), rng.uniform(-6, 6)
        pts.append(("n1", f"s{i}", g, x, y, rng.random(), rng.random(),
                    math.floor(x / g), math.floor(y / g)))
    for a in range(12):
        x, y = rng.uniform(-6, 6), rng.uniform(-6, 6)
        centres.append(("n1", a, x, y, rng.random(), rng.random(), math.floor(x / g),
                        math.floor(y / g)))
    p = spark.createDataFrame(pts, "network_id string, station_id string, g double, x double, "
                              "y double, u double, v double, px long, py long")
    c = spark.createDataFrame(centres, "network_id string, area int, x double, y double, "
                              "u double, v double, cx long, cy long")
    got = {r.station_id: r.area for r in _nearest_centre(p, c, ["x", "y", "u", "v"]).collect()}

    def brute(q):
        return min(centres, key=lambda cc: ((q[3] - cc[2]) ** 2 + (q[4] - cc[3]) ** 2
                                            + (q[5] - cc[4]) ** 2 + (q[6] - cc[5]) ** 2, cc[1]))[1]

    assert got == {q[1]: brute(q) for q in pts}


def test_incremental_mart_refresh_equals_rebuild(spark):
    from dockwise.sources.tables import NETWORKS_SCHEMA
    from dockwise.streaming import kpis as skpis

    root = data_dir("sf0.001")
    docs = spark.read.schema(DOCS_SCHEMA).parquet(table_path(root, "feed_docs"))
    networks = spark.read.schema(NETWORKS_SCHEMA).parquet(table_path(root, "networks"))
    scratch = tempfile.mkdtemp(prefix="dockwise-kpi-")
    landing = os.path.join(scratch, "landing")
    land(spark, docs, landing, 5)

    def deployment(name):
        folder = os.path.join(scratch, name)
        stores = loads.StationStores.at(spark, folder, table_path(root, "info_snapshots"),
                                        table_path(root, "status_snapshots"))
        log = loads.ForecastLog(spark, folder, table_path(root, "forecast_points"))
        return skpis.KpiMarts(spark, os.path.join(folder, "marts"), stores, log, networks)

    live = deployment("live")
    live.start()
    stream = sfeeds.read_docs_stream(spark, landing + "/*/*.parquet", max_files_per_trigger=1)
    skpis.stream_kpi_refresh(stream, live, os.path.join(scratch, "ckpt")).awaitTermination()

    # The same final tables rebuilt from scratch.
    check = skpis.KpiMarts(spark, os.path.join(scratch, "check"), live.stores, live.log,
                           networks)
    check.rebuild()
    for name in ("city_hourly", "station_hourly", "daily_volatility"):
        a, b = live.read(name), check.read(name)
        assert a.count() == b.count() > 0, name
        diff = a.exceptAll(b)
        assert diff.count() == 0, (name, [r.asDict() for r in diff.take(3)],
                                   [r.asDict() for r in b.exceptAll(a).take(3)])
    # The gate from kept counts equals the gate over the final tables.
    from dockwise.operators import conform, dimension, fact as fact_ops, quality
    status = live.stores.status.read()
    dim = dimension.dim_station(conform.conform_info(live.stores.info.read()))
    final_fact = fact_ops.fact_station_snapshot(conform.conform_status(status), dim,
                                                loads.current_forecast(live.log.read()),
                                                networks, fact_ops.polls(status))
    as_of = dt.datetime(2026, 10, 25, 4, 0, tzinfo=UTC)
    full = quality.quality_report(quality.GateInputs(status, final_fact, networks), as_of)
    kept = live.quality_report(as_of)
    assert full.exceptAll(kept).count() == 0 and kept.exceptAll(full).count() == 0


def test_long_chain_is_one_component(spark):
    dim = spark.createDataFrame([("n", f"s{i:02d}", 1.0, 1.0) for i in range(12)], "network_id string, station_id string, lat double, lon double")
    order = [0, *range(11, 0, -1)]
    links = [("n", f"s{a:02d}", f"s{b:02d}") for x, y in zip(order, order[1:]) for a, b in ((x, y), (y, x))]
    got = areas.station_components(dim, spark.createDataFrame(links, "network_id string, station_id string, neighbour_id string"))
    assert [r.component_size for r in got.select("component_size").distinct().collect()] == [12]
