"""Station and network timelines: spells, frozen reporters, flows, gaps and freshness.

Run detection ("gaps and islands") marks where a run starts by comparing a
row with the station's previous row, numbers runs with a running count of
starts, and collapses each run with one aggregate.  All these steps keep the
partitioning by station that conformed rows have, so a timeline is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.calendar import epoch_seconds
from dockwise.operators.fact import with_calendar
from dockwise.operators.sqlparts import (
    CONFORMED_INFO_CTE,
    CONFORMED_STATUS_CTE,
    LOCAL_STATUS_CTES,
    STATUS_CTES,
    with_ctes,
)

STATION_KEY = ["network_id", "station_id"]


def _whole_seconds(later: Column, earlier: Column) -> Column:
    """Elapsed whole seconds between two instants, cut toward zero (non-negative input)."""
    d = F.unix_micros(later) - F.unix_micros(earlier)
    return ((d - F.pmod(d, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def _timeline() -> Window:
    """A station's rows in time order; their number follows the poll rate and the time span."""
    return Window.partitionBy(*STATION_KEY).orderBy("snapshot_ts")


def with_previous(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` (and ``prev_snapshot_ts``): the station's previous row."""
    return df.withColumns({f"prev_{c}": F.lag(c).over(_timeline()) for c in dict.fromkeys(["snapshot_ts", *cols])})


def with_run_ids(df: DataFrame, starts: dict[str, str]) -> DataFrame:
    """Number runs per station: for each ``start -> run``, the count of starts up to the row."""
    upto = _timeline().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({r: F.sum(F.col(st).cast("long")).over(upto) for st, r in starts.items()})


def empty_spells(conformed: DataFrame) -> DataFrame:
    """Maximal runs with no bikes (``empty``) or no free docks (``full``) per station.

    A NULL count breaks a run; gaps between polls do not.  ``open_at_end`` is
    1 when the spell reaches the station's newest row.
    """
    empty = F.coalesce(F.col("num_bikes_available") == 0, F.lit(False))
    full = F.coalesce(F.col("num_docks_available") == 0, F.lit(False))
    rows = (conformed.select(*STATION_KEY, "snapshot_ts", empty.alias("_e"), full.alias("_f")))
    stepped = with_previous(rows, ["_e", "_f"])
    marked = (stepped
              .withColumn("_es", F.col("_e") & ~F.coalesce(F.col("prev__e"), F.lit(False)))
              .withColumn("_fs", F.col("_f") & ~F.coalesce(F.col("prev__f"), F.lit(False))))
    marked = with_run_ids(marked, {"_es": "_er", "_fs": "_fr"})
    kinds = F.explode(F.array(
        F.struct(F.lit("empty").alias("kind"), F.col("_e").alias("on"), F.col("_er").alias("run")),
        F.struct(F.lit("full").alias("kind"), F.col("_f").alias("on"), F.col("_fr").alias("run")),
        F.struct(F.lit("all").alias("kind"), F.lit(True).alias("on"), F.lit(0).cast("long").alias("run")),
    ))
    spells = (marked.select(*STATION_KEY, "snapshot_ts", kinds.alias("k"))
              .filter(F.col("k.on"))
              .groupBy(*STATION_KEY, F.col("k.kind").alias("kind"), F.col("k.run").alias("run"))
              .agg(F.min("snapshot_ts").alias("spell_start"), F.max("snapshot_ts").alias("spell_end"),
                   F.count(F.lit(1)).alias("polls")))
    newest = F.max(F.when(F.col("kind") == "all", F.col("spell_end"))).over(Window.partitionBy(*STATION_KEY))
    return spells.withColumn("_last", newest).filter("kind <> 'all'").select(
        *STATION_KEY, "kind", "spell_start", "spell_end", "polls",
        _whole_seconds(F.col("spell_end"), F.col("spell_start")).alias("duration_seconds"),
        F.when(F.col("spell_end") == F.col("_last"), 1).otherwise(0).alias("open_at_end"))


def stuck_stations(conformed: DataFrame, min_seconds: int = 7200) -> DataFrame:
    """Runs of identical (bikes, docks, last_reported) lasting at least min_seconds.

    NULL equals NULL.
    """
    vals = ["num_bikes_available", "num_docks_available", "last_reported"]
    stepped = with_previous(conformed.select(*STATION_KEY, "snapshot_ts", *vals), vals)
    same = None
    for c in vals:
        cond = F.col(f"prev_{c}").eqNullSafe(F.col(c))
        same = cond if same is None else same & cond
    start = F.col("prev_snapshot_ts").isNull() | ~same
    runs = with_run_ids(stepped.withColumn("_start", start), {"_start": "_run"})
    out = (runs.groupBy(*STATION_KEY, "_run")
           .agg(F.min("snapshot_ts").alias("run_start"), F.max("snapshot_ts").alias("run_end"),
                F.count(F.lit(1)).alias("polls"), *[F.first(c).alias(c) for c in vals]))
    long_enough = (F.unix_micros("run_end") - F.unix_micros("run_start")) >= min_seconds * 1_000_000
    return (out.filter(long_enough)
            .select(*STATION_KEY, "run_start", "run_end", "polls", *vals))


def station_net_flow_hourly(conformed: DataFrame, networks: DataFrame) -> DataFrame:
    """Bikes arriving and leaving per station and local hour, from consecutive snapshots.

    Each row after a station's first forms a step with its predecessor,
    across hours and gaps; a step with a NULL count on either side is
    skipped and belongs to the later row's hour.
    """
    rows = conformed.select(*STATION_KEY, "snapshot_ts", "num_bikes_available")
    delta = F.col("num_bikes_available") - F.col("prev_num_bikes_available")
    steps = (with_previous(rows, ["num_bikes_available"])
             .withColumn("_d", delta)
             .filter(F.col("_d").isNotNull())
             .select(*STATION_KEY, "snapshot_ts", "_d"))
    return (with_calendar(steps, networks)
            .groupBy(*STATION_KEY, "snapshot_hour_local")
            .agg(F.sum(F.when(F.col("_d") > 0, F.col("_d")).otherwise(0)).cast("long")
                 .alias("bikes_in"),
                 F.sum(F.when(F.col("_d") < 0, -F.col("_d")).otherwise(0)).cast("long")
                 .alias("bikes_out"),
                 F.count(F.lit(1)).alias("steps")))


def poll_gaps(polls: DataFrame, networks: DataFrame) -> DataFrame:
    """Consecutive polls of a network further apart than twice its poll interval.

    The window holds one network's distinct poll times (bounded by the time
    span, not by stations).
    """
    w = Window.partitionBy("network_id").orderBy("snapshot_ts")
    interval = F.col("poll_interval_s").cast("long")
    paired = (polls.withColumn("gap_start", F.lag("snapshot_ts").over(w))
              .filter(F.col("gap_start").isNotNull())
              .join(F.broadcast(networks.select("network_id", "poll_interval_s")), "network_id")
              .filter((F.unix_micros("snapshot_ts") - F.unix_micros("gap_start"))
                      > interval * 2 * 1_000_000))
    gap = _whole_seconds(F.col("snapshot_ts"), F.col("gap_start"))
    missed = ((gap * 2 + interval) - F.pmod(gap * 2 + interval, interval * 2)) / (interval * 2) - 1
    return paired.select("network_id", "gap_start", F.col("snapshot_ts").alias("gap_end"),
                         gap.alias("gap_seconds"), missed.cast("long").alias("missed_polls"))


def stale_reports(conformed: DataFrame, max_age_s: int = 900) -> DataFrame:
    """Rows whose station last reported more than max_age_s before the poll, or after it."""
    age = (epoch_seconds(F.col("snapshot_ts")) - F.col("last_reported")).cast("long")
    kind = F.when(age > max_age_s, "stale").when(age < 0, "future")
    return (conformed.filter(F.col("last_reported").isNotNull())
            .select(*STATION_KEY, "snapshot_ts", "last_reported",
                    age.alias("report_age_seconds"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def silent_stations(conformed: DataFrame, dim: DataFrame) -> DataFrame:
    """Known stations missing from their network's newest poll, with when each last reported."""
    last = conformed.groupBy(*STATION_KEY).agg(F.max("snapshot_ts").alias("last_status_ts"))
    known = last.join(dim.select(*STATION_KEY).withColumn("_in_dim", F.lit(1)), STATION_KEY, "full_outer")
    # One row a station: the newest poll comes from these, so the status rows are read once.
    newest = F.max("last_status_ts").over(Window.partitionBy("network_id"))
    return (known.withColumn("latest_poll_ts", newest)
            .filter("network_id is not null and latest_poll_ts is not null")
            .filter(F.col("last_status_ts").isNull()
                    | (F.col("last_status_ts") != F.col("latest_poll_ts")))
            .select(*STATION_KEY, "last_status_ts", "latest_poll_ts",
                    F.coalesce(F.col("_in_dim"), F.lit(0)).alias("in_dimension")))


def station_coverage(conformed: DataFrame, networks: DataFrame) -> DataFrame:
    """Share of its network's polls on a local date that included each station."""
    local = with_calendar(conformed.select(*STATION_KEY, "snapshot_ts"), networks)
    net = (local.groupBy("network_id", "snapshot_local_date")
           .agg(F.count_distinct("snapshot_ts").alias("network_polls")))
    sta = (local.groupBy(*STATION_KEY, "snapshot_local_date")
           .agg(F.count(F.lit(1)).alias("station_polls")))
    return (sta.join(net, ["network_id", "snapshot_local_date"])
            .select(*STATION_KEY, "snapshot_local_date", "station_polls", "network_polls",
                    (F.col("station_polls") / F.col("network_polls")).cast("double")
                    .alias("coverage")))


def feed_lag_hourly(conformed: DataFrame, networks: DataFrame) -> DataFrame:
    """How old the status feed was when polled, per network and local hour."""
    polls = conformed.select("network_id", "snapshot_ts", "last_updated").distinct()
    lag = (epoch_seconds(F.col("snapshot_ts")) - F.col("last_updated")).cast("long")
    return (with_calendar(polls.withColumn("_lag", lag), networks)
            .groupBy("network_id", "snapshot_hour_local")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.avg("_lag").cast("double").alias("avg_lag_seconds"),
                 F.max("_lag").alias("max_lag_seconds")))


def approx_station_count_hourly(conformed: DataFrame, networks: DataFrame,
                                lg_config_k: int = 14) -> DataFrame:
    """Distinct stations per network and local hour, estimated with an HLL sketch.

    The sketch is the partial aggregate, so map-side combining keeps the
    shuffle at one small sketch per group per task, however many rows a
    network has; sketches of small sets count exactly.
    """
    local = with_calendar(conformed.select("network_id", "station_id", "snapshot_ts"), networks)
    return (local.groupBy("network_id", "snapshot_hour_local")
            .agg(F.count(F.lit(1)).alias("snapshot_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k))
                 .alias("approx_station_count")))


def approx_bikes_quantiles(conformed: DataFrame, networks: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of bikes per station and local date."""
    local = with_calendar(
        conformed.filter(F.col("num_bikes_available").isNotNull())
        .select("network_id", "station_id", "snapshot_ts", "num_bikes_available"), networks)
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], accuracy)
    return (local.groupBy("network_id", "station_id", "snapshot_local_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("network_id", "station_id", "snapshot_local_date", "n",
                    F.col("_q")[0].cast("int").alias("p50_bikes"),
                    F.col("_q")[1].cast("int").alias("p90_bikes")))


EMPTY_SPELLS_SQL = STATUS_CTES + """,
m as (select network_id, station_id, snapshot_ts,
        coalesce(num_bikes_available = 0, false) as e, coalesce(num_docks_available = 0, false) as f,
        max(snapshot_ts) over (partition by network_id, station_id) as last_
      from conformed_status),
s as (select *, case when e and not coalesce(lag(e) over w, false) then 1 else 0 end as es,
                case when f and not coalesce(lag(f) over w, false) then 1 else 0 end as fs
      from m window w as (partition by network_id, station_id order by snapshot_ts)),
r as (select *, sum(es) over w as er, sum(fs) over w as fr
      from s window w as (partition by network_id, station_id order by snapshot_ts
                          rows between unbounded preceding and current row)),
k as (select network_id, station_id, snapshot_ts, last_, 'empty' as kind, er as run from r where e
      union all
      select network_id, station_id, snapshot_ts, last_, 'full', fr from r where f)
select network_id, station_id, kind, min(snapshot_ts) as spell_start, max(snapshot_ts) as spell_end,
       count(*) as polls,
       cast((epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts))) // 1000000 as bigint)
         as duration_seconds,
       case when max(snapshot_ts) = max(last_) then 1 else 0 end as open_at_end
from k group by network_id, station_id, kind, run"""

STUCK_STATIONS_SQL = STATUS_CTES + """,
m as (select *, case when row_number() over w = 1
                      or lag(num_bikes_available) over w is distinct from num_bikes_available
                      or lag(num_docks_available) over w is distinct from num_docks_available
                      or lag(last_reported) over w is distinct from last_reported
                     then 1 else 0 end as s
      from conformed_status window w as (partition by network_id, station_id order by snapshot_ts)),
r as (select *, sum(s) over (partition by network_id, station_id order by snapshot_ts
                             rows between unbounded preceding and current row) as run from m)
select network_id, station_id, min(snapshot_ts) as run_start, max(snapshot_ts) as run_end,
       count(*) as polls, first(num_bikes_available) as num_bikes_available,
       first(num_docks_available) as num_docks_available, first(last_reported) as last_reported
from r group by network_id, station_id, run
having epoch_us(max(snapshot_ts)) - epoch_us(min(snapshot_ts)) >= 7200000000"""

STATION_NET_FLOW_HOURLY_SQL = LOCAL_STATUS_CTES + """,
d as (select *, num_bikes_available - lag(num_bikes_available) over (
        partition by network_id, station_id order by snapshot_ts) as delta from local_status)
select network_id, station_id, snapshot_hour_local,
       cast(sum(case when delta > 0 then delta else 0 end) as bigint) as bikes_in,
       cast(sum(case when delta < 0 then -delta else 0 end) as bigint) as bikes_out,
       count(*) as steps
from d where delta is not null group by all"""

POLL_GAPS_SQL = STATUS_CTES + """,
p as (select distinct network_id, snapshot_ts from conformed_status),
g as (select network_id, lag(snapshot_ts) over (partition by network_id order by snapshot_ts)
        as gap_start, snapshot_ts as gap_end from p)
select g.network_id, gap_start, gap_end,
       cast((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 as bigint) as gap_seconds,
       cast(((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 * 2 + n.poll_interval_s)
            // (2 * n.poll_interval_s) - 1 as bigint) as missed_polls
from g join networks n on n.network_id = g.network_id
where gap_start is not null
  and epoch_us(gap_end) - epoch_us(gap_start) > 2 * n.poll_interval_s * 1000000"""

STALE_REPORTS_SQL = STATUS_CTES + """
select * from (
  select network_id, station_id, snapshot_ts, last_reported,
         cast((epoch_us(snapshot_ts) // 1000000) - last_reported as bigint) as report_age_seconds,
         case when (epoch_us(snapshot_ts) // 1000000) - last_reported > 900 then 'stale'
              when (epoch_us(snapshot_ts) // 1000000) - last_reported < 0 then 'future' end as kind
  from conformed_status where last_reported is not null) t
where kind is not null"""

SILENT_STATIONS_SQL = with_ctes(CONFORMED_STATUS_CTE, CONFORMED_INFO_CTE) + """,
dim as (select distinct network_id, station_id from conformed_info),
last as (select network_id, station_id, max(snapshot_ts) as last_status_ts from conformed_status
         group by all),
newest as (select network_id, max(snapshot_ts) as latest_poll_ts from conformed_status
           group by all),
known as (select network_id, station_id from last union select network_id, station_id from dim)
select k.network_id, k.station_id, l.last_status_ts, n.latest_poll_ts,
       case when d.station_id is not null then 1 else 0 end as in_dimension
from known k join newest n on n.network_id = k.network_id
left join last l on l.network_id = k.network_id and l.station_id = k.station_id
left join dim d on d.network_id = k.network_id and d.station_id = k.station_id
where l.last_status_ts is null or l.last_status_ts <> n.latest_poll_ts"""

STATION_COVERAGE_SQL = LOCAL_STATUS_CTES + """,
n as (select network_id, snapshot_local_date, count(distinct snapshot_ts) as network_polls
      from local_status group by all),
s as (select network_id, station_id, snapshot_local_date, count(*) as station_polls
      from local_status group by all)
select s.network_id, s.station_id, s.snapshot_local_date, station_polls, network_polls,
       cast(station_polls as double) / network_polls as coverage
from s join n using (network_id, snapshot_local_date)"""

FEED_LAG_HOURLY_SQL = LOCAL_STATUS_CTES + """,
p as (select distinct network_id, snapshot_ts, last_updated, snapshot_hour_local from local_status)
select network_id, snapshot_hour_local, count(*) as polls,
       cast(avg((epoch_us(snapshot_ts) // 1000000) - last_updated) as double) as avg_lag_seconds,
       cast(max((epoch_us(snapshot_ts) // 1000000) - last_updated) as bigint) as max_lag_seconds
from p group by all"""

APPROX_STATION_COUNT_HOURLY_SQL = LOCAL_STATUS_CTES + """
select network_id, snapshot_hour_local, count(*) as snapshot_count,
       count(distinct station_id) as approx_station_count
from local_status group by all"""


def demand_anomalies(flows: DataFrame, threshold: float = 3.5, accuracy: int = 10000
                     ) -> DataFrame:
    """Station-hours whose bike movement departs strongly from the station's usual pattern.

    Movement is bikes in plus bikes out in a local hour
    (``station_net_flow_hourly``).  The usual movement of a station in an
    hour of day is its median at that hour over all days, which a single odd
    day does not move.  With fewer than three days it is the station's mean
    level times the network's shape for that hour (the network's mean movement
    at that hour over its overall mean).  A station-hour is flagged when the robust z-score of its residual,
    ``residual / (1.4826 * MAD + 1)`` with the station's median absolute
    residual, reaches ``threshold`` either way; the ``+ 1`` keeps quiet
    stations from flagging single moves.
    """
    moves = (flows.withColumn("movement", (F.col("bikes_in") + F.col("bikes_out")).cast("double"))
             .withColumn("hour_of_day", F.hour("snapshot_hour_local")))
    level = moves.groupBy("network_id", "station_id").agg(F.avg("movement").alias("level"))
    overall = moves.groupBy("network_id").agg(F.avg("movement").alias("_all"))
    by_hour = moves.groupBy("network_id", "hour_of_day").agg(F.avg("movement").alias("_h"))
    shape = (by_hour.join(overall, "network_id")
             .select("network_id", "hour_of_day",
                     F.when(F.col("_all") > 0, F.col("_h") / F.col("_all")).otherwise(1.0)
                     .alias("shape")))
    own = (moves.groupBy("network_id", "station_id", "hour_of_day")
           .agg(F.percentile_approx("movement", 0.5, accuracy).alias("_median"), F.count("movement").alias("_days")))
    scored = (moves.join(level, ["network_id", "station_id"])
              .join(shape, ["network_id", "hour_of_day"])
              .join(own, ["network_id", "station_id", "hour_of_day"])
              .withColumn("usual_movement", F.when(F.col("_days") >= 3, F.col("_median"))
                          .otherwise(F.col("level") * F.col("shape")))
              .withColumn("residual", F.col("movement") - F.col("usual_movement")))
    mad = scored.groupBy("network_id", "station_id").agg(
        F.percentile_approx(F.abs(F.col("residual")), 0.5, accuracy).alias("mad"))
    score = F.col("residual") / (F.lit(1.4826) * F.col("mad") + F.lit(1.0))
    return (scored.join(mad, ["network_id", "station_id"])
            .withColumn("score", score.cast("double"))
            .filter(F.abs(F.col("score")) >= threshold)
            .select("network_id", "station_id", "snapshot_hour_local", "hour_of_day",
                    F.col("movement").cast("long").alias("movement"), "usual_movement", "mad",
                    "score"))
