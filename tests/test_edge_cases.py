"""Hand-built edge cases for rules that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from dockwise.operators import conform, fact, quality, weather
from dockwise.sources import feeds
from dockwise.sources.tables import DOCS_SCHEMA, NETWORKS_SCHEMA, STATUS_SCHEMA

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def status_rows(spark, rows):
    """rows: (network, station, snapshot_ts, bikes, docks[, ingested_at, payload])."""
    out = []
    for r in rows:
        net, sid, t, b, d = r[:5]
        ing = r[5] if len(r) > 5 else t
        payload = r[6] if len(r) > 6 else "{}"
        out.append((net, t, 1, 60, sid, b, d, 1, 1, 1, 0, payload, ing))
    return spark.createDataFrame(out, STATUS_SCHEMA)


def networks(spark, tz="Europe/Dublin"):
    return spark.createDataFrame([("n1", "Net", tz, 53.35, -6.26, ["en"], "u", 300)],
                                 NETWORKS_SCHEMA)


def test_state_and_flags_disagree_on_purpose(spark):
    s = status_rows(spark, [("n1", "a", ts("2024-10-26 10:00"), 0, 0),
                            ("n1", "b", ts("2024-10-26 10:00"), None, 5),
                            ("n1", "c", ts("2024-10-26 10:00"), -1, 5)])
    states = {r.station_id: r.station_state for r in fact.station_states(s).collect()}
    flags = {r.station_id: (r.is_empty, r.is_full, r.is_healthy)
             for r in fact.health_flags(s).collect()}
    assert states == {"a": "empty", "b": "healthy", "c": "healthy"}
    assert flags == {"a": (1, 1, 0), "b": (0, 0, 0), "c": (0, 0, 0)}


def test_nearest_weather_tie_goes_to_the_earlier_point(spark):
    polls = spark.createDataFrame(
        [("n1", ts("2024-10-26 01:29")), ("n1", ts("2024-10-26 01:31")),
         ("n1", ts("2024-10-26 01:30"))], "network_id string, snapshot_ts timestamp")
    points = spark.createDataFrame(
        [("n1", ts("2024-10-26 00:00"), 1.0, 0.0, 1.0, 800),
         ("n1", ts("2024-10-26 03:00"), 2.0, None, None, None)],
        "network_id string, hour_ts timestamp, temperature_c double, precipitation_mm double, "
        "wind_speed double, weather_code int")
    got = {r.snapshot_ts.strftime("%H:%M"): (r.hour_ts.strftime("%H:%M"), r.precipitation_mm)
           for r in weather.nearest_weather(polls, points).collect()}
    assert got == {"01:29": ("00:00", 0.0), "01:31": ("03:00", None), "01:30": ("00:00", 0.0)}


def test_nearest_weather_without_points_gives_nulls(spark):
    polls = spark.createDataFrame([("n1", ts("2024-10-26 01:29"))],
                                  "network_id string, snapshot_ts timestamp")
    points = spark.createDataFrame([("n2", ts("2024-10-26 00:00"), 1.0, 0.0, 1.0, 800)],
                                   "network_id string, hour_ts timestamp, temperature_c double, "
                                   "precipitation_mm double, wind_speed double, weather_code int")
    row = weather.nearest_weather(polls, points).collect()[0]
    assert row.hour_ts is None and row.temperature_c is None


def test_autumn_clock_change_is_one_local_hour(spark):
    s = status_rows(spark, [("n1", "a", ts("2024-10-27 00:30"), 1, 1),
                            ("n1", "a", ts("2024-10-27 01:30"), 1, 1)])
    hours = {r.snapshot_hour_local for r in
             fact.calendar_features(s, networks(spark)).collect()}
    assert hours == {dt.datetime(2024, 10, 27, 1, 0)}


def test_half_hour_zone_truncates_local_time(spark):
    s = status_rows(spark, [("n1", "a", ts("2024-10-26 10:50"), 1, 1)])
    row = fact.calendar_features(s, networks(spark, "Asia/Kathmandu")).collect()[0]
    assert row.snapshot_local_ts == dt.datetime(2024, 10, 26, 16, 35)
    assert row.snapshot_hour_local == dt.datetime(2024, 10, 26, 16, 0)
    assert (row.iso_dow, row.hour_of_day, row.month_of_year) == (6, 16, 10)


def test_conform_keeps_first_write_and_quarantines_null_ids(spark):
    t = ts("2024-10-26 10:00")
    s = status_rows(spark, [("n1", "a", t, 1, 1, ts("2024-10-26 10:01"), '{"x":2}'),
                            ("n1", "a", t, 9, 9, ts("2024-10-26 10:02"), '{"x":1}'),
                            ("n1", "a", t, 5, 5, ts("2024-10-26 10:01"), '{"x":1}'),
                            ("n1", "a ", t, 7, 7),
                            ("n1", None, t, 0, 0)])
    rows = {r.station_id: r.num_bikes_available for r in conform.conform_status(s).collect()}
    assert rows == {"a": 5, "a ": 7}
    assert conform.quarantine(s).count() == 1


def doc(spark, doc_id, feed, body, fetched="2024-10-26 10:00", landed="2024-10-26 10:01",
        network="n1"):
    return (doc_id, network, feed, ts(fetched), ts(landed), body)


def test_flag_coercion_and_unreadable_flag(spark):
    entries = [{"station_id": str(i), "num_bikes_available": 1, "num_docks_available": 1,
                "is_installed": v} for i, v in enumerate([True, 0, "1", 2, 1.9, None])]
    good = json.dumps({"last_updated": 1, "ttl": 60, "data": {"stations": entries}})
    bad = json.dumps({"last_updated": 1, "data": {"stations": [
        {"station_id": "x", "is_renting": "true"}]}})
    docs = spark.createDataFrame([doc(spark, 1, "station_status", good),
                                  doc(spark, 2, "station_status", bad),
                                  doc(spark, 3, "station_status", None),
                                  doc(spark, 4, "station_status", '{"last_updated": 1, "da')],
                                 DOCS_SCHEMA)
    rows = feeds.parse_station_status(docs).orderBy("entry_pos").collect()
    assert [r.is_installed for r in rows] == [1, 0, 1, 2, 1, None]
    assert {r.doc_id for r in rows} == {1}
    assert json.loads(rows[2].payload) == entries[2]


def test_documents_with_repeated_keys_are_valid(spark):
    # Bodies made up for the test: each repeats a key; the last one is cut off.
    status = '{"last_updated": 1, "ttl": 5, "ttl": 6, "data": {"stations": [{"station_id": "s", "x": 1, "x": 2, "is_renting": 1}]}}'
    forecast = '{"cod": 1, "cod": 2, "list": [{"dt": 1729936800, "main": {"temp": 7.5}}]}'
    discovery = '{"ttl": 5, "ttl": 6, "data": {"en": {"feeds": [{"name": "station_information", "url": "i"}, {"name": "station_status", "url": "s"}]}}}'
    docs = spark.createDataFrame([
        doc(spark, 1, "station_status", status), doc(spark, 2, "station_information", status),
        doc(spark, 3, "forecast", forecast), doc(spark, 4, "gbfs", discovery),
        doc(spark, 5, "station_status", status[:-9])], DOCS_SCHEMA)
    assert [(r.station_id, r.is_renting) for r in feeds.parse_station_status(docs).collect()] == [("s", 1)]
    assert [r.station_id for r in feeds.parse_station_info(docs).collect()] == ["s"]
    assert [r.temperature_c for r in feeds.parse_forecast(docs).collect()] == [7.5]
    assert feeds.feed_discovery(docs).count() == 2


def test_discovery_language_falls_back_to_document_order(spark):
    body = json.dumps({"data": {
        "nl": {"feeds": [{"name": "station_information", "url": "i"},
                         {"name": "station_status", "url": "s1"},
                         {"name": "station_status", "url": "s2"}]},
        "fr": {"feeds": []}}})
    docs = spark.createDataFrame([doc(spark, 1, "gbfs", body)], DOCS_SCHEMA)
    got = {r.feed_name: (r.language, r.url) for r in
           feeds.feed_discovery(docs, preferred_language="de").collect()}
    assert got == {"station_information": ("nl", "i"), "station_status": ("nl", "s2")}
    assert feeds.discovery_errors(docs).count() == 0


def test_forecast_parse_defaults(spark):
    body = json.dumps({"list": [
        {"dt": 1729987200, "main": {"temp": 1.5}, "wind": {"speed": 4.2},
         "weather": [{"id": 500}, {"id": 600}], "rain": {"3h": 0.5}, "snow": {"3h": 0.25}},
        {"dt": 1729998000, "main": None, "weather": []}]})
    docs = spark.createDataFrame([doc(spark, 1, "forecast", body),
                                  doc(spark, 2, "forecast", '{"list": []}')], DOCS_SCHEMA)
    rows = feeds.parse_forecast(docs).orderBy("entry_pos").collect()
    assert [(r.precipitation_mm, r.weather_code, r.temperature_c) for r in rows] == [
        (0.75, 500, 1.5), (0.0, None, None)]


def test_newest_forecast_version_wins_with_its_nulls(spark):
    points = spark.createDataFrame(
        [("n1", ts("2024-10-26 00:00"), ts("2024-10-26 06:00"), 5.0, 0.0, 1.0, 800, "{}"),
         ("n1", ts("2024-10-26 01:00"), ts("2024-10-26 06:00"), None, 0.0, 1.0, 800, "{}")],
        "network_id string, fetched_at timestamp, hour_ts timestamp, temperature_c double, "
        "precipitation_mm double, wind_speed double, weather_code int, payload string")
    row = weather.forecast_latest(points).collect()[0]
    assert row.temperature_c is None and row.versions == 2


def latest_rows(spark, rows):
    """rows: (station, bikes, docks, capacity, lat, lon)."""
    data = [("n1", s, f"S{s}", lat, lon, cap, ts("2024-10-26 10:00"), None,
             "empty" if b == 0 else ("full" if d == 0 else "healthy"), b, d)
            for s, b, d, cap, lat, lon in rows]
    return spark.createDataFrame(data, "network_id string, station_id string, name string, "
                                 "lat double, lon double, capacity int, snapshot_ts timestamp, "
                                 "snapshot_local_ts timestamp_ntz, station_state string, "
                                 "num_bikes_available int, num_docks_available int")


def test_freshness_boundary(spark):
    s = status_rows(spark, [("n1", "a", ts("2024-10-27 02:30"), 1, 1)])
    nets = spark.createDataFrame(
        [("n1", "Net", "UTC", 0.0, 0.0, ["en"], "u", 300),
         ("n2", "Other", "UTC", 0.0, 0.0, ["en"], "u", 300)], NETWORKS_SCHEMA)
    fresh = {r.network_id: r.value for r in
             quality.check_freshness(s, nets, dt.datetime(2024, 10, 27, 2, 45, tzinfo=UTC))
             .collect()}
    stale = {r.network_id: r.value for r in
             quality.check_freshness(s, nets, dt.datetime(2024, 10, 27, 2, 45, 1, tzinfo=UTC))
             .collect()}
    assert fresh == {"n1": 0, "n2": 1}
    assert stale == {"n1": 1, "n2": 1}


def test_capacity_check_counts_terms_independently(spark):
    f = spark.createDataFrame([("n1", 10, None, 12), ("n1", 10, 4, 7), ("n1", None, 5, 9),
                               ("n1", None, 50, 60)],
                              "network_id string, capacity int, num_bikes_available int, "
                              "num_docks_available int")
    nets = networks(spark)
    row = quality.check_capacity(f, nets).collect()[0]
    assert row.value == 2 and row.ok is False


def test_light_conform_equals_full_rule(spark):
    from tests.compare import data_dir
    from dockwise.sources.tables import Tables

    status = Tables(spark, data_dir("odd")).status
    full = conform.conform_status(status).drop("payload")
    light = conform.conform_status_light(status)
    assert full.exceptAll(light).count() == 0 and light.exceptAll(full).count() == 0


def test_writes_that_differ_only_in_the_place_of_a_null_are_decided_by_payload(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up payloads: their order is against the order of the counts.
    rows = [("n", at, 1, 60, "s", bikes, docks, 1, 1, 1, 5, payload, at)
            for bikes, docks, payload in ((3, None, "b"), (None, 3, "a"), (9, 9, "c"))]
    status = spark.createDataFrame(rows, STATUS_SCHEMA)
    assert [(r.num_bikes_available, r.num_docks_available) for r in conform.conform_status_light(status).collect()] == [(None, 3)]


def test_layers_are_built_without_payload(spark):
    from dockwise.plans.model import Model
    from tests.compare import data_dir

    assert "payload" not in Model(spark, data_dir("odd")).conformed_status.columns


def test_key_audit_shuffles_each_row_once_and_no_payload(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    row = ("n1", at, 1, 60, "s", 3, 4, 1, 1, 1, 5, "p", at)
    rows = [row, row, (*row[:11], "q", at), (*row[:4], None, *row[5:]), (*row[:4], "t", *row[5:])]
    audit = quality.duplicate_key_audit(spark.createDataFrame(rows, STATUS_SCHEMA), networks(spark))
    assert [tuple(r)[1:] for r in audit.collect()] == [(5, 1, 2, 1, 1)]
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "sha2" in plan


def test_unusable_discovery_is_reported(spark):
    good = json.dumps({"data": {"en": {"feeds": [
        {"name": "station_information", "url": "i"}, {"name": "station_status", "url": "s"}]}}})
    no_status = json.dumps({"data": {"en": {"feeds": [{"name": "station_information", "url": "i"}]}}})
    docs = spark.createDataFrame([
        doc(spark, 1, "gbfs", good, network="a"),
        doc(spark, 2, "gbfs", json.dumps({"data": {}}), network="b"),
        doc(spark, 3, "gbfs", no_status, network="c"),
        doc(spark, 4, "gbfs", "{not json", network="d"),
        # An older good document does not rescue a network whose newest one is unusable.
        doc(spark, 5, "gbfs", good, fetched="2024-10-25 10:00", network="c"),
    ], DOCS_SCHEMA)
    assert {r.network_id for r in feeds.feed_discovery(docs).collect()} == {"a"}
    errors = {r.network_id: r.reason for r in feeds.discovery_errors(docs).collect()}
    assert set(errors) == {"b", "c", "d"}


def test_bad_station_documents_are_quarantined_and_add_nothing(spark, tmp_path):
    from dockwise.sources import loads
    from dockwise.sources.tables import INFO_SCHEMA

    entry = {"station_id": "1", "num_bikes_available": 3, "num_docks_available": 2,
             "is_installed": 1, "is_renting": 1, "is_returning": 1, "last_reported": 1}
    ok = json.dumps({"last_updated": 1, "data": {"stations": [entry]}})
    no_id = json.dumps({"last_updated": 1, "data": {"stations": [entry, {"num_bikes_available": 1}]}})
    docs = spark.createDataFrame([
        doc(spark, 1, "station_status", ok),
        doc(spark, 2, "station_status", no_id, fetched="2024-10-26 10:05"),
        doc(spark, 3, "station_status", "", fetched="2024-10-26 10:10"),
    ], DOCS_SCHEMA)
    base = str(tmp_path / "base")
    spark.createDataFrame([], STATUS_SCHEMA).write.parquet(base + "/status")
    spark.createDataFrame([], INFO_SCHEMA).write.parquet(base + "/info")
    stores = loads.StationStores.at(spark, str(tmp_path / "store"), base + "/info",
                                    base + "/status")
    added = loads.load_station_docs(docs, stores)
    assert [(r.station_id, str(r.snapshot_ts)) for r in added.collect()] == [
        ("1", "2024-10-26 10:00:00")]
    reasons = {r.doc_id: r.reason for r in spark.read.parquet(stores.quarantine).collect()}
    assert reasons == {2: "entry without station_id", 3: "body is empty"}
    assert loads.load_station_docs(docs, stores).count() == 0
