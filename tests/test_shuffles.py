"""Station timelines are dealt out once, however many steps follow.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwise.operators import areas, conform, history, timeline
from dockwise.operators.fact import with_calendar
from dockwise.plans import jobs
from dockwise.session import prepare_session
from dockwise.sources.loads import ForecastLog, StationStores
from dockwise.sources.tables import FORECAST_SCHEMA, HISTORY_SCHEMA, INFO_SCHEMA, NETWORKS_SCHEMA, STATUS_SCHEMA
from dockwise.streaming.kpis import KpiMarts

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
NETWORK = [("n", "N", "UTC", 0.0, 0.0, ["en"], "", 300)]


def status(spark, rows):
    """``rows``: station, poll number, bikes, docks."""
    at = [START + dt.timedelta(minutes=5 * r[1]) for r in rows]
    return spark.createDataFrame([("n", t, 0, 60, s, b, d, 1, 1, 1, 0, "{}", t) for t, (s, _, b, d) in zip(at, rows)], STATUS_SCHEMA)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(network_id#")


def test_timelines_and_groups_share_one_shuffle(spark):
    rows = conform.conform_status_light(status(spark, [("a", 0, 1, 1), ("a", 1, 0, 2)]))
    networks = spark.createDataFrame(NETWORK, NETWORKS_SCHEMA)
    assert shuffles(timeline.stuck_stations(rows)) == 1
    assert shuffles(timeline.station_net_flow_hourly(rows, networks)) == 1


def test_stock_and_its_trends_shuffle_each_source_once(spark):
    rows = conform.conform_status_light(status(spark, [("a", 0, 1, 1), ("a", 12, 3, 2)]))
    older = spark.createDataFrame([("n", START - dt.timedelta(hours=1), "a", 4, 0)], HISTORY_SCHEMA)
    stock = history.stock_history(older, rows, spark.createDataFrame(NETWORK, NETWORKS_SCHEMA))
    assert shuffles(history.reliability_trends(stock)) == 2
    assert [r.bikes_change for r in stock.orderBy("snapshot_hour_local").collect()] == [None, -3, 2]


def test_alternatives_over_many_polls_and_neighbours(spark):
    # Station 0 is empty throughout; of its 20 neighbours, number k has bikes only at polls that k divides.
    polls, near = range(1, 151), range(2, 22)
    rows = [("0", p, 0, 5) for p in polls] + [(str(k), p, int(p % k == 0), 5) for k in near for p in polls]
    conformed = conform.conform_status_light(status(spark, rows))
    dim = spark.createDataFrame([("n", str(k), 0.0, 0.0) for k in (0, *near)], "network_id string, station_id string, lat double, lon double")
    pairs = spark.createDataFrame([("n", "0", str(k), k / 16) for k in near],
                                  "network_id string, station_id string, neighbour_id string, distance_km double")
    found = areas.outage_alternatives(conformed, dim, pairs, conformed.select("network_id", "snapshot_ts").distinct())
    row = found.filter("station_id = '0'").first()
    nearest = [min((k / 16 for k in near if p % k == 0), default=None) for p in polls]
    known = [km for km in nearest if km is not None]
    assert (row.kind, row.outage_polls, row.stranded_polls) == ("empty", 150, 150 - len(known))
    assert abs(row.mean_detour_km - sum(known) / len(known)) < 1e-9


def test_silent_stations_read_the_status_rows_once(spark):
    rows = conform.conform_status(status(spark, [("a", 0, 1, 1), ("b", 1, 1, 1)]))
    dim = spark.createDataFrame([("n", "b"), ("n", "c"), ("empty", "d")], "network_id string, station_id string")
    silent = timeline.silent_stations(rows, dim)
    assert silent._jdf.queryExecution().optimizedPlan().toString().count("lag(1") == 1
    assert sorted((r.station_id, r.last_status_ts is None, r.in_dimension) for r in silent.collect()) == [("a", False, 0), ("c", True, 1)]


def test_first_writes_are_not_sorted_before_the_shuffle(spark):
    rows = conform.conform_status(status(spark, [("a", 0, 1, 1), ("a", 1, 0, 2)]))
    assert "WindowGroupLimit" not in rows._jdf.queryExecution().executedPlan().toString()


def test_tasks_of_station_rows_stay_small(spark):
    prepare_session(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def night(spark):
    """Facts of one station around midnight (poll 288); only poll 289 finds it empty."""
    rows = conform.conform_status_light(status(spark, [("a", p, 0 if p == 289 else p, 1) for p in range(280, 310)]))
    weather = {c: F.lit(0.0) for c in ("temperature_c", "precipitation_mm", "wind_speed")}
    return with_calendar(rows, spark.createDataFrame(NETWORK, NETWORKS_SCHEMA)).withColumns(weather)


def by_poll(rows, column):
    return {(r.snapshot_ts.astimezone(dt.timezone.utc) - START) // dt.timedelta(minutes=5): r[column] for r in rows.collect()}


def stored_tables(spark, root):
    status(spark, [(s, p, p % 3, 1) for s in "ab" for p in range(40)]).write.parquet(f"{root}/status_snapshots.parquet")
    info = [("n", START, 0, 60, s, s, 0.0, 0.0, 10, "{}", START) for s in "ab"]
    spark.createDataFrame(info, INFO_SCHEMA).write.parquet(f"{root}/info_snapshots.parquet")
    spark.createDataFrame([("n", START, START, 1.0, 0.0, 1.0, 1, "{}")], FORECAST_SCHEMA).write.parquet(f"{root}/forecast_points.parquet")
    spark.createDataFrame(NETWORK, NETWORKS_SCHEMA).write.parquet(f"{root}/networks.parquet")
    return str(root)


def test_marts_kept_current_shuffle_status_rows_by_station(spark, tmp_path):
    prepare_session(spark)
    root = stored_tables(spark, tmp_path)
    stores = StationStores.at(spark, f"{root}/run", f"{root}/info_snapshots.parquet", f"{root}/status_snapshots.parquet")
    log = ForecastLog(spark, f"{root}/run", f"{root}/forecast_points.parquet")
    kpis = KpiMarts(spark, f"{root}/marts", stores, log, spark.read.parquet(f"{root}/networks.parquet"))
    facts = kpis._fact(None, f"{root}/facts")
    plan = facts._jdf.queryExecution().executedPlan().toString().splitlines()
    # Only the small information table is dealt out by its full key.
    assert sum("Exchange hashpartitioning(network_id#" in x and "snapshot_ts#" in x for x in plan) == 1
    assert facts.count() == 80


@pytest.mark.parametrize("job", [jobs.demand_anomalies, jobs.worst_periods_by_area])
def test_steps_over_all_polls_read_them_once(spark, tmp_path, job):
    assert not [f for f in job(spark, stored_tables(spark, tmp_path)).inputFiles() if "status_snapshots" in f]
