"""Shared fragments of the DuckDB reference queries used to test the operators.

The reference queries state each result independently of the Spark plan:
brute force where the Spark job is clever (nearest weather, allocation),
plain SQL elsewhere.  They run over views named after the raw tables.
"""

from __future__ import annotations


def rate_sql(pred: str, n: str = "count(*)") -> str:
    """Fraction of rows where ``pred`` holds, exact, half away from zero, DECIMAL(10,4)."""
    k = f"sum(case when {pred} then 1 else 0 end)"
    return (f"cast(cast(((20000 * {k} + {n}) // (2 * {n})) as decimal(18,0)) * 0.0001"
            f" as decimal(10,4))")


def mean_sql(col: str) -> str:
    """Mean of non-NULL integer values, exact, half away from zero, DECIMAL(10,2)."""
    s, c = f"sum({col})", f"count({col})"
    return (f"cast(case when {c} > 0 then sign({s}) * ((200 * abs({s}) + {c}) // (2 * {c}))"
            f" end as decimal(18,0)) * 0.01")


def mean2_sql(col: str) -> str:
    return f"cast({mean_sql(col)} as decimal(10,2))"


def local_sql(ts: str, tz: str) -> str:
    return f"timezone({tz}, {ts})"


RATES_SQL = ", ".join([
    rate_sql("num_bikes_available = 0") + " as empty_rate",
    rate_sql("num_docks_available = 0") + " as full_rate",
    rate_sql("num_bikes_available > 0 and num_docks_available > 0") + " as service_level",
])

WEATHER_SQL = ", ".join([
    "cast(avg(temperature_c) as decimal(10,2)) as avg_temperature_c",
    "cast(sum(precipitation_mm) as decimal(10,2)) as total_precipitation_mm",
    "cast(avg(wind_speed) as decimal(10,2)) as avg_wind_speed",
])

CONFORMED_STATUS_CTE = """conformed_status as (
  select * exclude (rn_) from (
    select *, row_number() over (
      partition by network_id, station_id, snapshot_ts order by ingested_at, payload,
        last_updated nulls last, ttl nulls last, num_bikes_available nulls last,
        num_docks_available nulls last, is_installed nulls last, is_renting nulls last,
        is_returning nulls last, last_reported nulls last) as rn_
    from status_snapshots where station_id is not null) t
  where rn_ = 1)"""

CONFORMED_INFO_CTE = """conformed_info as (
  select * exclude (rn_) from (
    select *, row_number() over (
      partition by network_id, station_id, snapshot_ts order by ingested_at, payload,
        last_updated nulls last, ttl nulls last, name nulls last, lat nulls last,
        lon nulls last, capacity nulls last) as rn_
    from info_snapshots where station_id is not null) t
  where rn_ = 1)"""

DIM_STATION_CTE = """dim_station as (
  select network_id, station_id, snapshot_ts as effective_ts, name, lat, lon, capacity
  from (select *, row_number() over (
          partition by network_id, station_id order by snapshot_ts desc) as rn_
        from conformed_info) t
  where rn_ = 1)"""

FORECAST_LATEST_CTE = """forecast_latest as (
  select network_id, hour_ts, fetched_at, temperature_c, precipitation_mm, wind_speed,
         weather_code, versions
  from (select *, row_number() over (
          partition by network_id, hour_ts order by fetched_at desc) as rn_,
        count(distinct fetched_at) over (partition by network_id, hour_ts) as versions
        from forecast_points) t
  where rn_ = 1)"""

NEAREST_WEATHER_CTE = """polls as (select distinct network_id, snapshot_ts from conformed_status),
nearest_weather as (
  select network_id, snapshot_ts, hour_ts, temperature_c, precipitation_mm, wind_speed,
         weather_code
  from (select p.network_id, p.snapshot_ts, f.hour_ts, f.temperature_c, f.precipitation_mm,
               f.wind_speed, f.weather_code,
               row_number() over (
                 partition by p.network_id, p.snapshot_ts
                 order by abs(epoch_us(f.hour_ts) - epoch_us(p.snapshot_ts)), f.hour_ts) as rn_
        from polls p left join forecast_latest f on f.network_id = p.network_id) t
  where rn_ = 1)"""

FACT_CTE = """fact as (
  select s.network_id, s.snapshot_ts,
    timezone(n.timezone, s.snapshot_ts) as snapshot_local_ts,
    date_trunc('hour', timezone(n.timezone, s.snapshot_ts)) as snapshot_hour_local,
    cast(timezone(n.timezone, s.snapshot_ts) as date) as snapshot_local_date,
    cast(isodow(timezone(n.timezone, s.snapshot_ts)) as int) as iso_dow,
    cast(hour(timezone(n.timezone, s.snapshot_ts)) as int) as hour_of_day,
    cast(month(timezone(n.timezone, s.snapshot_ts)) as int) as month_of_year,
    s.station_id, d.name, d.lat, d.lon, d.capacity,
    s.num_bikes_available, s.num_docks_available, s.is_installed, s.is_renting,
    s.is_returning, s.last_reported,
    case when s.num_bikes_available = 0 then 'empty'
         when s.num_docks_available = 0 then 'full' else 'healthy' end as station_state,
    w.temperature_c, w.precipitation_mm, w.wind_speed, w.weather_code
  from conformed_status s
  left join networks n on n.network_id = s.network_id
  left join dim_station d on d.network_id = s.network_id and d.station_id = s.station_id
  left join nearest_weather w on w.network_id = s.network_id and w.snapshot_ts = s.snapshot_ts)"""


def with_ctes(*ctes: str) -> str:
    return "with " + ",\n".join(ctes) + "\n"


FACT_CTES = with_ctes(CONFORMED_STATUS_CTE, CONFORMED_INFO_CTE, DIM_STATION_CTE,
                      FORECAST_LATEST_CTE, NEAREST_WEATHER_CTE, FACT_CTE)

STATUS_CTES = with_ctes(CONFORMED_STATUS_CTE)

LOCAL_STATUS_CTE = """local_status as (
  select s.*, timezone(n.timezone, s.snapshot_ts) as snapshot_local_ts,
    date_trunc('hour', timezone(n.timezone, s.snapshot_ts)) as snapshot_hour_local,
    cast(timezone(n.timezone, s.snapshot_ts) as date) as snapshot_local_date
  from conformed_status s left join networks n on n.network_id = s.network_id)"""

LOCAL_STATUS_CTES = with_ctes(CONFORMED_STATUS_CTE, LOCAL_STATUS_CTE)
