"""The station snapshot fact and its row-level pieces.

``fact_station_snapshot`` is one row per conformed status row with local
calendar fields, today's station attributes, the state and the weather of
the nearest forecast point.  The joins are all keyed:

* networks (one row per network, a bounded table) gives the time zone;
* the dimension is joined on ``(network_id, station_id)``;
* weather is solved once per distinct poll ``(network_id, snapshot_ts)``
  and joined back on that key, so the as-of search never touches the
  per-station rows.

Adaptive execution picks broadcast or sort-merge for the last two from
their measured sizes at run time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.functions.calendar import calendar_columns
from dockwise.functions.health import health_flag_columns, station_state
from dockwise.operators.sqlparts import FACT_CTES, LOCAL_STATUS_CTES, STATUS_CTES
from dockwise.operators.weather import nearest_weather

FACT_COLUMNS = [
    "network_id", "snapshot_ts", "snapshot_local_ts", "snapshot_hour_local",
    "snapshot_local_date", "iso_dow", "hour_of_day", "month_of_year", "station_id", "name",
    "lat", "lon", "capacity", "num_bikes_available", "num_docks_available", "is_installed",
    "is_renting", "is_returning", "last_reported", "station_state", "temperature_c",
    "precipitation_mm", "wind_speed", "weather_code",
]
CALENDAR_COLUMNS = ["snapshot_local_ts", "snapshot_hour_local", "snapshot_local_date",
                    "iso_dow", "hour_of_day", "month_of_year"]


def zones(networks: DataFrame) -> DataFrame:
    """(network_id, timezone): one row per network, small enough to broadcast."""
    return F.broadcast(networks.select("network_id", "timezone"))


def with_calendar(df: DataFrame, networks: DataFrame, ts: str = "snapshot_ts") -> DataFrame:
    """Add the local calendar columns of ``ts`` in each row's network zone."""
    cols = calendar_columns(F.col(ts), F.col("timezone"))
    return (df.join(zones(networks), "network_id", "left")
            .withColumns(cols).drop("timezone"))


def calendar_features(conformed: DataFrame, networks: DataFrame) -> DataFrame:
    return (with_calendar(conformed, networks)
            .select("network_id", "station_id", "snapshot_ts", *CALENDAR_COLUMNS))


def station_states(conformed: DataFrame) -> DataFrame:
    return conformed.select("network_id", "station_id", "snapshot_ts", "num_bikes_available",
                            "num_docks_available", station_state().alias("station_state"))


def health_flags(conformed: DataFrame) -> DataFrame:
    return (conformed.withColumns(health_flag_columns())
            .select("network_id", "station_id", "snapshot_ts", "is_empty", "is_full",
                    "is_healthy"))


def attach_station(conformed: DataFrame, dim: DataFrame) -> DataFrame:
    """Every conformed row with today's name, position and capacity (NULL when unknown)."""
    return (conformed.join(dim.drop("effective_ts"), ["network_id", "station_id"], "left")
            .select("network_id", "station_id", "snapshot_ts", "name", "lat", "lon", "capacity",
                    "num_bikes_available", "num_docks_available"))


def polls(status: DataFrame) -> DataFrame:
    """Distinct (network_id, snapshot_ts) of status rows with an id.

    Equal for raw and conformed status (conforming keeps every poll of a row
    with an id), so it is taken from the raw rows: two columns, combined
    map-side, with no window over the full rows.
    """
    return (status.filter(F.col("station_id").isNotNull())
            .select("network_id", "snapshot_ts").distinct())


def fact_station_snapshot(conformed: DataFrame, dim: DataFrame, latest_weather: DataFrame,
                          networks: DataFrame, poll_times: DataFrame | None = None,
                          store: Callable[[DataFrame], DataFrame] = lambda weather: weather) -> DataFrame:
    """The 24-column snapshot fact.

    ``poll_times`` are the distinct polls of the status (``polls``); pass
    them from the raw table to keep the weather search off the conformed
    rows.  ``store`` may write the weather of the polls and read it back: Spark
    then knows how small it is and joins it without a shuffle of the status rows.
    """
    poll_times = polls(conformed) if poll_times is None else poll_times
    weather = store(nearest_weather(poll_times, latest_weather).drop("hour_ts"))
    # Rows are widened late: what a join adds goes through the shuffles after it.
    joined = (conformed.join(weather, ["network_id", "snapshot_ts"], "left")
              .join(dim.drop("effective_ts"), ["network_id", "station_id"], "left"))
    return (with_calendar(joined, networks)
            .withColumn("station_state", station_state())
            .select(*FACT_COLUMNS))


CALENDAR_FEATURES_SQL = LOCAL_STATUS_CTES + """
select network_id, station_id, snapshot_ts, snapshot_local_ts, snapshot_hour_local,
       snapshot_local_date, cast(isodow(snapshot_local_ts) as int) as iso_dow,
       cast(hour(snapshot_local_ts) as int) as hour_of_day,
       cast(month(snapshot_local_ts) as int) as month_of_year
from local_status"""

STATION_STATE_SQL = STATUS_CTES + """
select network_id, station_id, snapshot_ts, num_bikes_available, num_docks_available,
       case when num_bikes_available = 0 then 'empty'
            when num_docks_available = 0 then 'full' else 'healthy' end as station_state
from conformed_status"""

HEALTH_FLAGS_SQL = STATUS_CTES + """
select network_id, station_id, snapshot_ts,
       case when num_bikes_available = 0 then 1 else 0 end as is_empty,
       case when num_docks_available = 0 then 1 else 0 end as is_full,
       case when num_bikes_available > 0 and num_docks_available > 0 then 1 else 0 end
         as is_healthy
from conformed_status"""

ATTACH_STATION_SQL = FACT_CTES + """
select network_id, station_id, snapshot_ts, name, lat, lon, capacity, num_bikes_available,
       num_docks_available
from fact"""

FACT_STATION_SNAPSHOT_SQL = FACT_CTES + "select * from fact"
