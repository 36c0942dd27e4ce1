"""The day-ahead forecast: better than yesterday's count, and blind to the day it predicts.  All counts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from dockwise.operators.tomorrow import stock_forecast_tomorrow

FIRST = dt.date(2026, 9, 1)


def counts(date, hour, station, holidays):
    off = date.weekday() >= 5 or date in holidays
    wave = (3 if off else 9) * (hour in range(8, 18))
    return 12 - wave + (station + date.day * 7 + hour) % 3


def table(spark, changed_from=None):
    holidays = {FIRST + dt.timedelta(days=d) for d in (9, 23, 36)}
    rows = []
    for day in range(44):
        date = FIRST + dt.timedelta(days=day)
        for station in range(4):
            for hour in range(0, 24, 3):
                bikes = counts(date, hour, station, holidays)
                if changed_from and date >= changed_from:
                    bikes = None if hour == 21 and date > changed_from else 40 - bikes
                rows.append(("n", f"s{station}", dt.datetime.combine(date, dt.time(hour)), bikes))
    stock = spark.createDataFrame(rows, "network_id string, station_id string, snapshot_hour_local timestamp_ntz, num_bikes_available int")
    return stock, spark.createDataFrame([("n", d, name) for d in holidays for name in "ab"], "network_id string, date date, name string")


def test_beats_yesterday_and_sees_no_later_day(spark):
    plain = stock_forecast_tomorrow(*table(spark)).cache()
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_bikes")))
    learnt, naive = plain.agg(off("predicted_bikes"), off("yesterday_bikes")).first()
    assert learnt < 0.8 * naive
    assert plain.filter("predicted_bikes is null or predicted_bikes < 0").count() == 0
    day = FIRST + dt.timedelta(days=37)
    keyed = lambda df: {(r.station_id, r.snapshot_hour_local): round(r.predicted_bikes, 9)
                        for r in df.filter(F.to_date("snapshot_hour_local") <= F.lit(day)).collect()}
    before, after = keyed(plain), keyed(stock_forecast_tomorrow(*table(spark, changed_from=day)))
    assert before == after and max(before)[1].date() == day


def test_without_history_yesterday_is_the_forecast(spark):
    stock, holidays = table(spark)
    two_days = stock.filter(F.to_date("snapshot_hour_local") <= F.lit(FIRST + dt.timedelta(days=1)))
    got = stock_forecast_tomorrow(two_days, holidays).collect()
    assert got and all(r.predicted_bikes == r.yesterday_bikes for r in got)
    assert stock_forecast_tomorrow(stock.limit(0), holidays).count() == 0
