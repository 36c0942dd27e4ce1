"""Jobs that keep their tables between runs: later runs, restarts, and changes that reach old dates.

Documents made here are made up for the test; the others come from the test tables.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dockwise.operators import quality
from dockwise.plans import runs, streams, writes
from dockwise.plans.model import Model
from dockwise.sources import loads
from dockwise.sources.tables import DOCS_SCHEMA, Tables
from dockwise.streaming import kpis
from tests.compare import data_dir, diff, duck, duck_rows, spark_rows

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 10, 25, 4, 0, tzinfo=UTC)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def without_write_times(deployment):
    d = deployment
    return {"status": d.stores.status.read().drop("ingested_at"),
            "info": d.stores.info.read().drop("ingested_at"),
            "forecast": loads.current_forecast(d.forecasts.read())}


def total(report, column):
    return sum(r[column] for r in report.collect())


def test_runs_over_parts_equal_one_run_and_a_repeat_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    whole = runs.Deployment(spark, root, str(tmp_path / "whole"))
    first = runs.run_once(whole, AS_OF, fail=False)
    want = duck_rows(duck(root), "select network_id, count(*) as n from (" + loads.INGEST_STATION_FEEDS_SQL + ") t group by 1")
    assert {r.network_id: r.status_rows_added for r in first.collect() if r.status_rows_added} == {r["network_id"]: r["n"] for r in want}
    assert total(first, "documents_rejected") == (spark.read.parquet(whole.stores.quarantine).count()
                                                  + spark.read.parquet(whole.forecasts.quarantine).count())
    marts = spark.read.parquet(f"{whole.marts()}/city_hourly")
    assert marts.count() > 0

    again = runs.run_once(whole, AS_OF, fail=False)
    for column in ("status_rows_added", "info_rows_added", "forecast_hours_updated", "documents_rejected"):
        assert total(first, column) > 0 and total(again, column) == 0
    assert total(again, "checks_failed") == total(first, "checks_failed")
    assert same(marts, spark.read.parquet(f"{whole.marts()}/city_hourly"))

    parts = runs.Deployment(spark, root, str(tmp_path / "parts"))
    docs = parts.model.docs
    cut = docs.approxQuantile("doc_id", [0.5], 0.0)[0]
    parts.model.docs = docs.filter(F.col("doc_id") <= cut)
    added = total(runs.run_once(parts, AS_OF, fail=False), "status_rows_added")
    parts.model.docs = docs
    added += total(runs.run_once(parts, AS_OF, fail=False), "status_rows_added")
    assert added == total(first, "status_rows_added")
    wanted = without_write_times(whole)
    for name, table in without_write_times(parts).items():
        assert same(table, wanted[name]), name
    assert same(marts, spark.read.parquet(f"{parts.marts()}/city_hourly"))


def test_a_run_that_broke_off_is_made_up_for(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    d = runs.Deployment(spark, root, str(tmp_path))

    def lost(*_):
        raise OSError("executors are gone")

    with monkeypatch.context() as m:
        m.setattr(runs, "write_marts", lost)
        with pytest.raises(OSError):
            runs.run_once(d, AS_OF, fail=False)
    assert d.last_run() is None
    stored = d.stores.status.read().count()
    # The next run loads no row twice, builds the marts, and fails for its checks only at the end.
    with pytest.raises(quality.QualityGateFailed, match=r"= 1, expected 0"):
        runs.scheduled_run(spark, root, str(tmp_path), AS_OF)
    assert d.stores.status.read().count() == stored
    assert same(spark.read.parquet(f"{d.marts()}/city_hourly").select("network_id", "snapshot_count"),
                d.stored_model().city_hourly.select("network_id", "snapshot_count"))
    assert d.new_documents().count() == 0


def test_quality_gate_fails_by_default(spark):
    root = data_dir("sf0.001")
    with pytest.raises(quality.QualityGateFailed) as error:
        writes.quality_gate(spark, root, AS_OF)
    report = writes.quality_gate(spark, root, AS_OF, fail=False)
    for r in report.filter("not ok").collect():
        assert f"{r.network_id}: {r.check_name} = {r.value}, expected 0" in str(error.value)


def landing_root(spark, folder, name="sf0.001"):
    """A table root whose documents land later; the other tables are the test tables."""
    source = data_dir(name)
    for table in ("networks", "status_snapshots", "info_snapshots", "forecast_points"):
        os.symlink(f"{source}/{table}.parquet", folder / f"{table}.parquet")
    os.mkdir(folder / "feed_docs.parquet")
    rows = Tables(spark, source).docs.orderBy("doc_id").collect()
    return str(folder), rows


def land(spark, root, rows, name):
    spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(1).write.parquet(f"{root}/../{name}")
    part = next(f for f in os.listdir(f"{root}/../{name}") if f.endswith(".parquet"))
    os.link(f"{root}/../{name}/{part}", f"{root}/feed_docs.parquet/{name}.parquet")


@pytest.mark.parametrize("job,key", [
    (streams.stream_station_feeds, ["network_id", "station_id", "snapshot_ts"]),
    (streams.stream_forecast, ["network_id", "hour_ts"]),
    (streams.stream_latest_state, ["network_id", "station_id"]),
    (streams.stream_state_changes, ["network_id", "station_id", "snapshot_ts"]),
    (streams.stream_freshness_alerts, ["network_id", "fetched_at"]),
    (streams.stream_kpi_refresh, ["network_id", "snapshot_hour_local"]),
])
def test_stopped_job_goes_on_in_its_folder(spark, tmp_path, monkeypatch, job, key):
    tables = tmp_path / "tables"
    tables.mkdir()
    root, rows = landing_root(spark, tables)
    third = len(rows) // 3
    land(spark, root, rows[:third], "a")
    folder = str(tmp_path / "job")
    job(spark, root, folder)
    land(spark, root, rows[third:2 * third], "b")
    land(spark, root, rows[2 * third:], "c")
    if job is streams.stream_station_feeds:
        # The job breaks down after it has written a batch, before the batch counts as done.
        write = loads.load_station_docs

        def breaks(*args, **named):
            write(*args, **named)
            raise OSError("the driver is gone")

        with monkeypatch.context() as m:
            m.setattr(loads, "load_station_docs", breaks)
            with pytest.raises(Exception):
                job(spark, root, folder, max_files=1)
    resumed = spark_rows(job(spark, root, folder, max_files=1))
    assert not diff(resumed, spark_rows(job(spark, data_dir("sf0.001"))), key, {c: 0.0100001 for c in (
        "avg_temperature_c", "avg_wind_speed", "total_precipitation_mm")})


def test_a_capacity_cut_reaches_the_gate_of_its_batch(spark, tmp_path):
    root = data_dir("sf0.001")
    m = Model(spark, root)
    stores = loads.StationStores.at(spark, str(tmp_path), f"{root}/info_snapshots.parquet", f"{root}/status_snapshots.parquet")
    live = kpis.KpiMarts(spark, str(tmp_path / "marts"), stores, loads.ForecastLog(spark, str(tmp_path), f"{root}/forecast_points.parquet"), m.networks)
    live.start()
    busy = m.fact.filter("num_bikes_available > 1 and capacity > 0").groupBy("network_id", "station_id").count().orderBy(F.desc("count"), "station_id").first()
    at = dt.datetime(2026, 10, 26, tzinfo=UTC)
    body = json.dumps({"last_updated": 1, "ttl": 60, "data": {"stations": [{"station_id": busy.station_id, "name": "Cut", "lat": 1.0, "lon": 1.0, "capacity": 1}]}})
    os.mkdir(tmp_path / "landing")
    spark.createDataFrame([(10**9, busy.network_id, "station_information", at, at, body)], DOCS_SCHEMA).write.parquet(str(tmp_path / "landing" / "a"))
    docs = streams.sfeeds.read_docs_stream(spark, str(tmp_path / "landing" / "a"))
    before = {tuple(r) for r in live.quality_report(AS_OF).collect()}
    kpis.stream_kpi_refresh(docs, live, str(tmp_path / "checkpoint"), as_of=AS_OF).awaitTermination()
    after = spark.read.parquet(str(tmp_path / "marts" / "quality" / "batch=0"))
    now = Model(spark, root)
    now.status, now.info = stores.status.read(), stores.info.read()
    full = quality.quality_report(quality.GateInputs(now.status, now.fact, now.networks), AS_OF)
    assert same(after, full)
    changed = {tuple(r) for r in after.collect()} - before
    assert {r[:2] for r in changed} == {(busy.network_id, quality.CAPACITY)}
