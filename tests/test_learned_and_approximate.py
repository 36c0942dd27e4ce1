"""Queries without an exact answer: checked by held-out quality and by their error bounds."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from dockwise.plans import jobs
from dockwise.plans.model import Model
from tests.compare import data_dir


def test_risk_label_quality_and_rules(spark):
    root = data_dir("sf0.001")
    r = jobs.risk_label_next_hour(spark, root).cache()
    assert r.count() > 0
    for label, p in (("label_empty", "p_empty"), ("label_full", "p_full")):
        auc = BinaryClassificationEvaluator(rawPredictionCol=p, labelCol=label).evaluate(
            r.withColumn(label, F.col(label).cast("double")))
        assert auc >= 0.75, (label, auc)
    bad = r.filter((F.col("p_empty") < 0) | (F.col("p_empty") > 1) | (F.col("p_full") < 0)
                   | (F.col("p_full") > 1))
    assert bad.count() == 0
    rule = (F.when((F.col("p_empty") >= 0.5) & (F.col("p_empty") >= F.col("p_full")), "empty")
            .when(F.col("p_full") >= 0.5, "full").otherwise("ok"))
    assert r.filter(rule != F.col("risk_label")).count() == 0


def test_bikes_forecast_beats_no_change(spark):
    root = data_dir("sf0.001")
    out = jobs.bikes_forecast_next_hour(spark, root)
    now = Model(spark, root).conformed_status.select("network_id", "station_id", "snapshot_ts",
                                                  "num_bikes_available")
    j = out.join(now, ["network_id", "station_id", "snapshot_ts"]).cache()
    assert j.count() == out.count() > 0
    row = j.agg(F.avg(F.abs(F.col("predicted_bikes") - F.col("actual_bikes"))).alias("model"),
                F.avg(F.abs(F.col("num_bikes_available") - F.col("actual_bikes"))).alias("same"),
                F.min("predicted_bikes").alias("low")).first()
    assert row.model <= row.same + 1e-9
    assert row.low >= 0


def test_approx_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.001")
    got = jobs.approx_bikes_quantiles(spark, root)
    values = (jobs.calendar_features(spark, root)
              .join(Model(spark, root).conformed_status, ["network_id", "station_id", "snapshot_ts"])
              .filter(F.col("num_bikes_available").isNotNull())
              .groupBy("network_id", "station_id", "snapshot_local_date")
              .agg(F.sort_array(F.collect_list("num_bikes_available")).alias("v")))
    rows = got.join(values, ["network_id", "station_id", "snapshot_local_date"]).collect()
    assert len(rows) == got.count() > 0
    for r in rows:
        n = len(r.v)
        assert r.n == n
        for q, value in ((0.5, r.p50_bikes), (0.9, r.p90_bikes)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert any(abs(p - target) <= slack for p in positions), (r, q)


def test_approx_station_count_bounds(spark):
    root = data_dir("sf0.001")
    got = jobs.approx_station_count_hourly(spark, root)
    exact = (jobs.calendar_features(spark, root)
             .groupBy("network_id", "snapshot_hour_local")
             .agg(F.count_distinct("station_id").alias("exact")))
    for r in got.join(exact, ["network_id", "snapshot_hour_local"]).collect():
        if r.exact <= 100:
            assert r.approx_station_count == r.exact
        else:
            assert abs(r.approx_station_count - r.exact) <= 0.05 * r.exact


def test_worst_periods_come_from_the_rows_of_their_area(spark):
    root = data_dir("sf0.001")
    m = Model(spark, root)
    clusters = jobs.station_area_clusters(spark, root).cache()
    assert clusters.count() == m.dim.filter("lat is not null and lon is not null").count()
    good = F.when((F.col("num_bikes_available") > 0) & (F.col("num_docks_available") > 0), 1.0).otherwise(0.0)
    kind = F.when(F.col("iso_dow") > 5, "weekend").otherwise("weekday").alias("day_type")
    key = ["network_id", "area_id", "day_type", "hour_of_day"]
    plain = {tuple(r[k] for k in key): (r.n, r.bad) for r in m.fact.join(clusters, ["network_id", "station_id"]).withColumn("day_type", kind)
             .groupBy(*key).agg(F.count(F.lit(1)).alias("n"), (1 - F.avg(good)).alias("bad")).collect()}
    worst = jobs.worst_periods_by_area(spark, root).orderBy("network_id", "rank").collect()
    for net in {k[0] for k in plain}:
        listed = [tuple(r[k] for k in key) for r in worst if r.network_id == net]
        all_bad = sorted((bad for k, (_, bad) in plain.items() if k[0] == net), reverse=True)
        assert [round(plain[k][1], 9) for k in listed] == [round(b, 9) for b in all_bad[:10]]
    assert all(r.snapshot_count == plain[tuple(r[k] for k in key)][0] for r in worst)


def test_anomalies_are_rare_and_known_station_hours(spark):
    root = data_dir("sf0.001")
    flows = jobs.station_net_flow_hourly(spark, root)
    key = ["network_id", "station_id", "snapshot_hour_local"]
    found = jobs.demand_anomalies(spark, root).select(*key)
    assert found.exceptAll(flows.select(*key)).count() == 0
    assert found.count() < 0.1 * flows.count()
