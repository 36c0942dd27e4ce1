"""One job per query: ``job(spark, root) -> DataFrame`` over the tables under ``root``.

Each job builds a lazy plan from the raw tables (``dockwise.plans.model``)
with the library defaults; the caller runs it.  Jobs that must write take
their output folder from the session (``dockwise.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwise.operators import (
    areas,
    conform,
    fact,
    history,
    impact,
    marts,
    models,
    overnight,
    quality,
    rebalance,
    reports,
    routes,
    timeline,
    tomorrow,
    weather,
)
from dockwise.plans.model import Model
from dockwise.session import cut_lineage, new_run_dir, written
from dockwise.sources import feeds


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    """Current station dimension: the newest information row of every station ever seen."""
    return Model(spark, root).dim


def forecast_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current forecast per network and instant: the newest fetch, NULLs included."""
    return Model(spark, root).forecast_latest


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How forecasts for one instant changed across fetches."""
    return weather.forecast_revisions(Model(spark, root).forecast)


def weather_span(spark: SparkSession, root: str) -> DataFrame:
    """Per network: count and range of current forecast instants."""
    m = Model(spark, root)
    return weather.weather_span(m.forecast_latest, m.networks)


def nearest_weather(spark: SparkSession, root: str) -> DataFrame:
    """For every poll, the current forecast point nearest in time (earlier wins a tie)."""
    m = Model(spark, root)
    return weather.nearest_weather(m.polls, m.forecast_latest)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Local calendar fields of every conformed status row in its network's zone."""
    m = Model(spark, root)
    return fact.calendar_features(m.conformed_status, m.networks)


def station_state(spark: SparkSession, root: str) -> DataFrame:
    """Every conformed status row classified as empty, full or healthy."""
    return fact.station_states(Model(spark, root).conformed_status)


def health_flags(spark: SparkSession, root: str) -> DataFrame:
    """Three independent 0/1 flags per conformed status row."""
    return fact.health_flags(Model(spark, root).conformed_status)


def attach_station(spark: SparkSession, root: str) -> DataFrame:
    """Conformed status rows with today's station attributes (NULL when unknown)."""
    m = Model(spark, root)
    return fact.attach_station(m.conformed_status, m.dim)


def fact_station_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot fact: calendar, attributes, state and nearest weather per row."""
    return Model(spark, root).fact


def city_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per network and local hour: stations, rows, rates and weather (flagship query)."""
    return Model(spark, root).city_hourly


def station_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stations of each network's newest poll with state, weather and flags."""
    return Model(spark, root).station_latest


def station_hourly_named(spark: SparkSession, root: str) -> DataFrame:
    """station_hourly with the station's current name, position and capacity."""
    m = Model(spark, root)
    return marts.station_hourly_named(m.station_hourly, m.dim)


def station_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local date: rows, mean bikes, rates and state changes."""
    m = Model(spark, root)
    return marts.station_daily_kpis(m.fact, m.daily_volatility)


def network_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per network and local date: stations, rows, rates and state changes."""
    m = Model(spark, root)
    return marts.network_daily_kpis(m.fact, m.daily_volatility)


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical day per station: rates by local hour, weekdays and weekends apart."""
    return marts.hour_of_day_profile(Model(spark, root).fact)


def weather_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rates by network, wet or dry, and 5-degree temperature band."""
    return marts.weather_impact(Model(spark, root).fact)


def worst_stations_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the ten stations with the highest empty and full rates."""
    m = Model(spark, root)
    return marts.worst_stations_by_rate(m.fact, m.dim)


# Reports over the newest poll and the marts.

def network_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per network's newest poll: counts by flag and service level."""
    return reports.network_summary(Model(spark, root).station_latest)


def state_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stations per state at each network's newest poll, most common first."""
    return reports.state_distribution(Model(spark, root).station_latest)


def empty_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per network, up to 15 empty or nearly empty stations at the newest poll."""
    return reports.empty_risk(Model(spark, root).station_latest)


def full_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per network, up to 15 full or nearly full stations at the newest poll."""
    return reports.full_risk(Model(spark, root).station_latest)


def snapshot_age(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per network: reference time, newest snapshot (UTC and local) and its age."""
    m = Model(spark, root)
    return reports.snapshot_age(m.polls, m.networks, as_of)


def raw_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per network: stored information and status rows and the newest snapshot."""
    m = Model(spark, root)
    return reports.raw_counts(m.info, m.status, m.networks)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per network: rows of the dimension, fact and hourly layers."""
    m = Model(spark, root)
    return reports.layer_counts(m.dim, m.fact, m.station_hourly, m.city_hourly, m.networks)


def recent_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the five most recent station-hours, worst first."""
    return reports.recent_station_hours(Model(spark, root).station_hourly)


def city_health_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rates of each network in time order, for charts."""
    return reports.city_health_series(Model(spark, root).city_hourly)


def negative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the 25 newest stored rows with a negative count."""
    return reports.negative_rows(Model(spark, root).status)


# Quality checks.

def check_null_station(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: stored status rows without a station id."""
    m = Model(spark, root)
    return quality.check_null_station(m.status, m.networks)


def check_negative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: stored status rows with a negative count."""
    m = Model(spark, root)
    return quality.check_negative_counts(m.status, m.networks)


def check_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: facts whose counts exceed today's capacity."""
    m = Model(spark, root)
    return quality.check_capacity(m.fact, m.networks)


def check_weather_present(spark: SparkSession, root: str) -> DataFrame:
    """Quality check: facts without a temperature from the nearest point."""
    m = Model(spark, root)
    return quality.check_weather_present(m.fact, m.networks)


def check_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Quality check: networks whose newest snapshot is over 900 s old."""
    m = Model(spark, root)
    return quality.check_freshness(m.status, m.networks, as_of)


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per network: repeated, conflicting and id-less stored status rows."""
    m = Model(spark, root)
    return quality.duplicate_key_audit(m.status, m.networks)


# Rebalancing at each network's newest poll.

def _latest_plan(m: Model) -> dict[str, DataFrame]:
    # Receivers and donors both read the newest polls: materialise them once.
    latest = cut_lineage(rebalance.candidates(m.station_latest))
    receivers = rebalance.receiver_needs(latest)
    donors = rebalance.donor_supply(latest)
    pairs = rebalance.donors_in_range(receivers, donors)
    moves = rebalance.rebalance_moves(pairs)
    return {"receivers": receivers, "donors": donors, "pairs": pairs, "moves": moves}


def receiver_needs(spark: SparkSession, root: str) -> DataFrame:
    """Per network, up to 20 stations to receive bikes at the newest poll."""
    return _latest_plan(Model(spark, root))["receivers"].drop("snapshot_ts")


def donor_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per network, up to 40 stations able to give bikes at the newest poll."""
    return _latest_plan(Model(spark, root))["donors"].drop("snapshot_ts")


def donors_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Receiver-donor pairs of one network within 2 km."""
    return (_latest_plan(Model(spark, root))["pairs"]
            .drop("snapshot_ts", "bikes_needed", "movable_bikes", "receiver_station",
                  "donor_station"))


def rebalance_moves(spark: SparkSession, root: str) -> DataFrame:
    """Greedy move plan at each network's newest poll, nearest donor first."""
    return _latest_plan(Model(spark, root))["moves"]


def unserved_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Receivers whose need the move plan leaves unmet."""
    p = _latest_plan(Model(spark, root))
    return rebalance.unserved_receivers(p["receivers"], p["moves"]).drop("snapshot_ts")


def top_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the ten largest moves, shortest first among equals."""
    return rebalance.top_moves(_latest_plan(Model(spark, root))["moves"])


def move_segments(spark: SparkSession, root: str) -> DataFrame:
    """Map data: both ends of every move and label midpoints of the top five."""
    p = _latest_plan(Model(spark, root))
    return rebalance.move_segments(p["moves"], p["receivers"], p["donors"])


def rebalance_routes(spark: SparkSession, root: str) -> DataFrame:
    """Van runs: each donor's suggested moves as one tour, nearest stop next."""
    m = Model(spark, root)
    return routes.rebalance_routes(_latest_plan(m)["moves"], m.dim)


# Rebalancing replayed at every poll.

def _every_poll_plan(m: Model) -> dict[str, DataFrame]:
    # Receivers and donors both read the fact: materialise the candidate rows once.
    cands = cut_lineage(rebalance.candidates(m.fact))
    receivers = rebalance.receiver_needs(cands)
    donors = rebalance.donor_supply(cands)
    pairs = rebalance.donors_in_range(receivers, donors)
    moves = rebalance.rebalance_moves(pairs)
    return {"receivers": receivers, "donors": donors, "pairs": pairs, "moves": moves}


def rebalance_all_polls(spark: SparkSession, root: str) -> DataFrame:
    """The greedy move plan replayed at every poll of every network."""
    return _every_poll_plan(Model(spark, root))["moves"]


def rebalance_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per network and local date: bikes needed, moved and unserved over all polls."""
    m = Model(spark, root)
    p = _every_poll_plan(m)
    unserved = rebalance.unserved_receivers(p["receivers"], p["moves"])
    return rebalance.backtest(m.fact, p["receivers"], p["moves"], unserved)


# Timelines, freshness and approximate aggregates.

def empty_spells(spark: SparkSession, root: str) -> DataFrame:
    """Continuous spells with no bikes or no free docks, per station."""
    return timeline.empty_spells(Model(spark, root).conformed_status)


def stuck_stations(spark: SparkSession, root: str) -> DataFrame:
    """Runs of frozen counts and report time lasting two hours or more."""
    return timeline.stuck_stations(Model(spark, root).conformed_status)


def station_net_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Bikes arriving and leaving per station and local hour."""
    m = Model(spark, root)
    return timeline.station_net_flow_hourly(m.conformed_status, m.networks)


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps longer than twice the poll interval in each network's polling."""
    m = Model(spark, root)
    return timeline.poll_gaps(m.polls, m.networks)


def stale_reports(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose station reported long before the poll, or after it."""
    return timeline.stale_reports(Model(spark, root).conformed_status)


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Known stations missing from their network's newest poll."""
    m = Model(spark, root)
    return timeline.silent_stations(m.conformed_status, m.dim)


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of its network's polls on a local date that included each station."""
    m = Model(spark, root)
    return timeline.station_coverage(m.conformed_status, m.networks)


def feed_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How old the status feed was when polled, per network and local hour."""
    m = Model(spark, root)
    return timeline.feed_lag_hourly(m.conformed_status, m.networks)


def approx_station_count_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations per network and local hour from HLL sketches."""
    m = Model(spark, root)
    return timeline.approx_station_count_hourly(m.conformed_status, m.networks)


def approx_bikes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of bikes per station-day."""
    m = Model(spark, root)
    return timeline.approx_bikes_quantiles(m.conformed_status, m.networks)


# Stock by local hour, over older history and stored polls together.

def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Each station's stock at the end of every local hour, and its change."""
    return Model(spark, root).stock


def holiday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Empty and full rates on public holidays against ordinary days of the same weekday."""
    m = Model(spark, root)
    return history.holiday_profile(m.stock, m.tables.holidays)


def reliability_trends(spark: SparkSession, root: str) -> DataFrame:
    """Week by week, whether each station is becoming more or less reliable."""
    return history.reliability_trends(Model(spark, root).stock)


def long_term_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Stations by outage hours, with the starting stock or capacity change that would help."""
    m = Model(spark, root)
    return history.long_term_fixes(m.stock, m.dim)


def overnight_plan(spark: SparkSession, root: str) -> DataFrame:
    """Overnight moves that bring stations to their best starting stock over the shortest ways."""
    m = Model(spark, root)
    newest = conform.conform_status(marts.only_latest_polls(m.status))
    return overnight.overnight_plan(history.long_term_fixes(m.stock, m.dim), m.dim, newest)


def rebalance_impact(spark: SparkSession, root: str) -> DataFrame:
    """Outage hours of every past day, replayed with and without the suggested moves."""
    m = Model(spark, root)
    return impact.rebalance_impact(m.stock, m.dim, new_run_dir(spark, "impact"))


# Station graph.

def station_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of stations of one network within 2 km."""
    return areas.station_neighbours(Model(spark, root).dim)


def station_components(spark: SparkSession, root: str) -> DataFrame:
    """Areas: connected components of stations within 2 km."""
    m = Model(spark, root)
    return areas.station_components(m.dim, areas.station_neighbours(m.dim))


# Landed feed documents.

def parse_station_status(spark: SparkSession, root: str) -> DataFrame:
    """Station status documents flattened to one row per entry."""
    return feeds.parse_station_status(Model(spark, root).docs)


def parse_station_info(spark: SparkSession, root: str) -> DataFrame:
    """Station information documents flattened to one row per entry."""
    return feeds.parse_station_info(Model(spark, root).docs)


def parse_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast documents flattened to one row per point."""
    return feeds.parse_forecast(Model(spark, root).docs).drop("landed_at")


# Next-hour models.

def risk_label_next_hour(spark: SparkSession, root: str) -> DataFrame:
    """Held-out probability of an empty or full station within the next hour."""
    return models.risk_label_next_hour(Model(spark, root).fact)


def bikes_forecast_next_hour(spark: SparkSession, root: str) -> DataFrame:
    """Held-out forecast of each station's bikes one hour ahead."""
    return models.bikes_forecast_next_hour(Model(spark, root).fact)


def stock_forecast_tomorrow(spark: SparkSession, root: str) -> DataFrame:
    """Held-out forecast of each station's bikes for every hour of the next day."""
    m = Model(spark, root)
    return tomorrow.stock_forecast_tomorrow(written(m.stock, "stock"), m.tables.holidays)


# Area planning and anomalies.

def demand_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours whose bike movement departs strongly from the usual pattern."""
    m = Model(spark, root)
    flows = timeline.station_net_flow_hourly(m.conformed_status, m.networks)
    # Each step compares the same station-hours, far fewer than polls: they are written once.
    return timeline.demand_anomalies(written(flows, "hourly_flows"))


def station_area_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Service areas by position and emptiness pattern (k-means per network)."""
    m = Model(spark, root)
    return areas.station_area_clusters(m.dim, m.fact, m.networks)


def worst_periods_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the ten worst (area, day type, hour) periods."""
    m = Model(spark, root)
    # Areas and periods read the same few columns of the fact: they are written once.
    rows = written(m.fact.select("network_id", "station_id", "num_bikes_available", "num_docks_available",
                                 "iso_dow", "hour_of_day"), "area_rows")
    return areas.worst_periods_by_area(rows, areas.station_area_clusters(m.dim, rows, m.networks))


def outage_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Per station, outages without a usable station nearby and the distance to the nearest one."""
    m = Model(spark, root)
    dim = cut_lineage(m.dim)
    return areas.outage_alternatives(m.conformed_status, dim, areas.station_neighbours(dim), m.polls)
