"""Results worked out by hand on a few rows, all made up for the test."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockwise.operators import fact, reports
from dockwise.plans.model import Model
from dockwise.sources import loads
from dockwise.sources.tables import DOCS_SCHEMA, FORECAST_SCHEMA
from tests.test_edge_cases import networks, status_rows, ts


def test_snapshot_age(spark):
    polls = spark.createDataFrame([("n1", ts("2024-10-01 10:00")), ("n1", ts("2024-10-01 10:05"))], "network_id string, snapshot_ts timestamp")
    r = reports.snapshot_age(polls, networks(spark), ts("2024-10-01 10:07")).first()
    assert (r.snapshot_age_seconds, r.latest_snapshot_local) == (120, dt.datetime(2024, 10, 1, 11, 5))


def test_later_landed_forecast_of_one_fetch_wins(spark, tmp_path):
    # One fetch landed three times, with 5.0, then 7.0, then 5.0 degrees.
    at, landed = ts("2024-10-01 10:00"), [ts(f"2024-10-01 1{h}:00") for h in range(3)]
    body = lambda t: json.dumps({"list": [{"dt": 1727784000, "main": {"temp": t}, "wind": {}, "weather": []}]})
    docs = spark.createDataFrame([(i, "n1", "forecast", at, landed[i], body(t)) for i, t in enumerate((5.0, 7.0, 5.0))], DOCS_SCHEMA)
    base = str(tmp_path / "base")
    spark.createDataFrame([], FORECAST_SCHEMA).write.parquet(base)
    log, seen = loads.ForecastLog(spark, str(tmp_path), base), []
    for i in range(3):
        log.append_versions(docs.filter(F.col("doc_id") == i))
        seen.append(loads.current_forecast(log.read()).first().temperature_c)
    assert seen == [5.0, 7.0, 5.0]
    assert log.append_versions(docs).count() == 0 and log.logged().count() == 3
    assert os.listdir(f"{tmp_path}/forecast_versions").count("fetch_date=2024-10-01") == 1


def test_model_layers_can_be_replaced(spark):
    m = Model(spark, "unused")
    m.status = status_rows(spark, [("n1", "a", ts("2024-10-01 10:00"), 1, 5)])
    assert m.conformed_status.count() == m.polls.count() == 1
