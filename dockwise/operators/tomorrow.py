"""Day-ahead forecast of each station's bikes, hour by hour.

A prediction for a local date sees nothing of that date: its inputs are the stock at
the same hour of earlier dates, the calendar and the holidays.  Bikes repeat by hour
and by kind of day, so each window holds one hour of the day of one station, a row
a date, however long the history is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.history import HOUR, STATION, holiday_dates
from dockwise.session import written

BIKES = "num_bikes_available"
FEATURES = ["yesterday", "week_ago", "last_week", "alike", "was_alike", "day_off"]


def day_ahead_features(stock: DataFrame, holidays: DataFrame) -> DataFrame:
    """Station-hours with a count and one 24 hours earlier, and what earlier dates tell about them.

    ``alike`` is the mean at that hour over the last four weeks' dates of the same
    kind, working days or days off; ``was_alike`` is that mean for the kind of day
    that yesterday was, so the difference shows what the change of kind brings.
    """
    dated = stock.select(*STATION, HOUR, BIKES, F.to_date(HOUR).alias("_date")).join(
        holiday_dates(holidays), ["network_id", "_date"], "left")
    off = F.when(F.col("_holiday").isNotNull() | (F.weekday("_date") >= 5), 1.0).otherwise(0.0)
    hour = Window.partitionBy(*STATION, F.hour(HOUR)).orderBy(F.unix_date("_date"))

    def past(value: Column, first: int, last: int = -1) -> Column:
        return F.avg(value).over(hour.rangeBetween(first, last))

    rows = dated.withColumn("day_off", off)
    free = F.when(F.col("day_off") == 1, F.col(BIKES))
    busy = F.when(F.col("day_off") == 0, F.col(BIKES))
    rows = rows.select(
        *STATION, HOUR, BIKES, "day_off", past(F.col(BIKES), -1).alias("yesterday"),
        past(F.col("day_off"), -1).alias("_was_off"), past(F.col(BIKES), -7, -7).alias("week_ago"),
        past(F.col(BIKES), -7).alias("last_week"), past(free, -28).alias("_free"), past(busy, -28).alias("_busy"))
    kind = lambda on: F.coalesce(F.when(on == 1, F.col("_free")).otherwise(F.col("_busy")), F.col("last_week"))
    return (rows.filter(F.col(BIKES).isNotNull() & F.col("yesterday").isNotNull())
            .withColumns({"alike": kind(F.col("day_off")), "was_alike": kind(F.col("_was_off")),
                          "week_ago": F.coalesce("week_ago", "last_week")})
            .drop("_was_off", "_free", "_busy"))


def held_out_start(stock: DataFrame) -> DataFrame:
    """(network_id, _start): the local hour at which a network's last quarter begins."""
    first, last = F.min(HOUR).cast("timestamp"), F.max(HOUR).cast("timestamp")
    micros = F.unix_micros(first) + ((F.unix_micros(last) - F.unix_micros(first)) * 3 / 4).cast("long")
    return stock.groupBy("network_id").agg(F.timestamp_micros(micros).cast("timestamp_ntz").alias("_start"))


def stock_forecast_tomorrow(stock: DataFrame, holidays: DataFrame,
                            trust: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Predicted bikes of every held-out station-hour, next to the actual count and yesterday's.

    A robust linear model learns the change since yesterday from the rows before
    the held-out period.  How far to trust it is chosen on the last fifth of those
    rows; without any such rows yesterday's count is the prediction.
    """
    rows = written(day_ahead_features(stock, holidays).join(held_out_start(stock), "network_id")
                   .withColumn("_change", F.col(BIKES) - F.col("yesterday")), "day_ahead")
    known, test = rows.filter(F.col(HOUR) < F.col("_start")), rows.filter(F.col(HOUR) >= F.col("_start"))
    span = known.groupBy("network_id").agg(F.min(HOUR).alias("_first"))
    late = F.unix_micros(F.col("_start").cast("timestamp")) - F.unix_micros(F.col(HOUR).cast("timestamp"))
    whole = F.unix_micros(F.col("_start").cast("timestamp")) - F.unix_micros(F.col("_first").cast("timestamp"))
    known = known.join(span, "network_id").withColumn("_late", late * 5 < whole)

    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_change", predictionCol="_learnt", loss="huber", maxIter=50)])

    def predicted(share: float) -> Column:
        return F.greatest(F.col("yesterday") + share * F.col("_learnt"), F.lit(0.0))

    best, early = 0.0, known.filter(~F.col("_late"))
    if early.take(1):
        errors = model.fit(early).transform(known.filter("_late")).agg(
            *[F.avg(F.abs(predicted(s) - F.col(BIKES))).alias(str(i)) for i, s in enumerate(trust)]).first()
        best = min((e, s) for e, s in zip(errors, trust))[1] if errors[0] is not None else 0.0
    scored = model.fit(known).transform(test) if best else test.withColumn("_learnt", F.lit(0.0))
    return scored.select(*STATION, HOUR, F.col(BIKES).alias("actual_bikes"),
                         F.col("yesterday").cast("int").alias("yesterday_bikes"), predicted(best).alias("predicted_bikes"))
