"""The analytics layers of one table root, built lazily and shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import conform, dimension, fact, history, marts, weather
from dockwise.session import prepare_session, written
from dockwise.sources.tables import Tables


class Model:
    """Raw tables under ``root`` and the layers derived from them.

    Every property is a lazy DataFrame; only ``fact`` first writes the weather of
    all polls, a small table.
    """

    def __init__(self, spark: SparkSession, root: str):
        prepare_session(spark)
        self.spark = spark
        self.tables = Tables(spark, root)

    @cached_property
    def networks(self) -> DataFrame:
        return self.tables.networks

    @cached_property
    def status(self) -> DataFrame:
        return self.tables.status

    @cached_property
    def info(self) -> DataFrame:
        return self.tables.info

    @cached_property
    def forecast(self) -> DataFrame:
        return self.tables.forecast

    @cached_property
    def docs(self) -> DataFrame:
        return self.tables.docs

    @cached_property
    def conformed_status(self) -> DataFrame:
        """Without ``payload``, which no layer reads."""
        return conform.conform_status_light(self.status)

    @cached_property
    def conformed_info(self) -> DataFrame:
        return conform.conform_info(self.info)

    @cached_property
    def dim(self) -> DataFrame:
        return dimension.dim_station(self.conformed_info)

    @cached_property
    def forecast_latest(self) -> DataFrame:
        return weather.forecast_latest(self.forecast)

    @cached_property
    def fact(self) -> DataFrame:
        return fact.fact_station_snapshot(self.conformed_status, self.dim, self.forecast_latest,
                                          self.networks, self.polls, lambda weather: written(weather, "poll_weather"))

    @cached_property
    def polls(self) -> DataFrame:
        return fact.polls(self.status)

    @cached_property
    def latest_fact(self) -> DataFrame:
        """The fact over each network's newest poll only (filtered before conforming)."""
        latest = marts.only_latest_polls(self.status)
        return fact.fact_station_snapshot(conform.conform_status(latest), self.dim,
                                          self.forecast_latest, self.networks, fact.polls(latest))

    @cached_property
    def station_latest(self) -> DataFrame:
        return marts.station_latest(self.latest_fact)

    @cached_property
    def station_hourly(self) -> DataFrame:
        return marts.station_hourly(self.fact)

    @cached_property
    def city_hourly(self) -> DataFrame:
        return marts.city_hourly(self.fact)

    @cached_property
    def daily_volatility(self) -> DataFrame:
        return marts.daily_volatility(self.fact)

    @cached_property
    def stock(self) -> DataFrame:
        """Stock by local hour over the older history and the stored polls."""
        return history.stock_history(self.tables.history, self.conformed_status, self.networks)
