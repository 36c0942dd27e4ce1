"""Station history by local hour: stock, holidays and long-term fixes.

Older hourly polls and recent five-minute polls become one series, the stock at the
end of every local hour.  Everything here works on that series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.health import (
    health_rate_aggs,
    is_empty,
    is_full,
    is_healthy,
    rounded_ratio,
)
from dockwise.operators.fact import with_calendar
from dockwise.session import written

STATION = ["network_id", "station_id"]
HOUR = "snapshot_hour_local"
COUNTS = ["num_bikes_available", "num_docks_available"]


def stock_history(history: DataFrame, conformed: DataFrame, networks: DataFrame) -> DataFrame:
    """Stock of each station at the end of every local hour, and its change over the hour.

    ``history`` and ``conformed`` status count together; of two rows for one poll
    the conformed one wins.  The hour's newest poll counts even if its counts are
    NULL; negative counts become NULL.  The change is NULL without a row exactly
    one hour earlier on the local clock.
    """
    def hour_ends(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*STATION, HOUR).agg(
            F.max("_order").alias("_order"), *[F.max_by(c, "_order").alias(c) for c in ("snapshot_ts", *COUNTS)])

    # In numbers, newest polls are found by hashing; rows without a time come first.
    micros = F.coalesce(F.unix_micros("snapshot_ts"), F.lit(-(1 << 61)))
    older, recent = (with_calendar(rows.select(*STATION, "snapshot_ts", *COUNTS), networks)
                     .select(*STATION, HOUR, "snapshot_ts", *COUNTS, (micros * 2 + rank).alias("_order"))
                     for rank, rows in enumerate((history, conformed)))
    hours = (hour_ends(older.unionByName(hour_ends(recent).select(older.columns)).repartition(*STATION))
             .select(*STATION, HOUR, "snapshot_ts", *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in COUNTS]))
    station = Window.partitionBy(*STATION).orderBy(HOUR)
    hour_ago = ((F.lag(HOUR).over(station) + F.expr("interval 1 hour")) == F.col(HOUR)) & F.col("station_id").isNotNull()
    change = F.col("num_bikes_available") - F.lag("num_bikes_available").over(station)
    return hours.withColumn("bikes_change", F.when(hour_ago, change))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """(network_id, _date, _holiday): each network's holidays, listed once."""
    return (holidays.select("network_id", F.col("date").alias("_date")).distinct()
            .withColumn("_holiday", F.lit(True)))


def holiday_profile(stock: DataFrame, holidays: DataFrame) -> DataFrame:
    """Empty and full rates on public holidays and on ordinary days of the same weekday.

    Only weekdays on which a station has seen a holiday are listed.
    """
    dated = stock.withColumn("_date", F.to_date(HOUR)).join(
        holiday_dates(holidays), ["network_id", "_date"], "left")
    days = (dated.groupBy(*STATION, "_date")
            .agg(F.any_value("_holiday").alias("_holiday"), F.count(F.lit(1)).alias("_rows"),
                 F.sum(is_empty()).alias("_empty"), F.sum(is_full()).alias("_full")))
    on = {"holiday": F.col("_holiday").isNotNull(), "ordinary": F.col("_holiday").isNull()}

    def share(kind: str, part: str) -> Column:
        rows = F.coalesce(F.sum(F.when(on[kind], F.col("_rows"))), F.lit(0))
        hits = F.coalesce(F.sum(F.when(on[kind], F.col(part))), F.lit(0))
        return rounded_ratio(hits, rows, 4)

    return (days.groupBy(*STATION, (F.weekday("_date") + 1).cast("int").alias("iso_dow"))
            .agg(F.count_if(on["holiday"]).alias("holiday_days"),
                 F.count_if(on["ordinary"]).alias("ordinary_days"),
                 share("holiday", "_empty").alias("holiday_empty_rate"),
                 share("ordinary", "_empty").alias("ordinary_empty_rate"),
                 share("holiday", "_full").alias("holiday_full_rate"),
                 share("ordinary", "_full").alias("ordinary_full_rate"))
            .filter("holiday_days > 0"))


def reliability_trends(stock: DataFrame) -> DataFrame:
    """Rates of each station and local week, and how its service changed within a week.

    The change compares only hours that the station also has 7 days earlier, so a
    partly covered week is held against the same hours of the week before.
    """
    clock = F.unix_seconds(F.col(HOUR).cast("timestamp"))
    week_ago = Window.partitionBy(*STATION).orderBy(clock).rangeBetween(-7 * 86400, -7 * 86400)
    paired = (stock.select(*STATION, HOUR, *COUNTS, is_healthy().alias("_now"))
              .withColumn("_then", F.when(F.col(HOUR).isNotNull() & F.col("station_id").isNotNull(), F.first("_now").over(week_ago))))
    gained = F.sum(F.when(F.col("_then").isNotNull(), F.col("_now") - F.col("_then")))
    return (paired.groupBy(*STATION, F.date_trunc("week", HOUR).cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("station_hours"), *health_rate_aggs(),
                 F.count("_then").alias("compared_hours"),
                 rounded_ratio(gained, F.count("_then"), 4).alias("service_change")))


def outage_starts(changes: Column, capacity: Column) -> Column:
    """For each hour of a day, which starting stocks leave the station empty, and which full.

    Replaying a day adds each change and cuts the stock to 0..capacity.  Such
    steps compose: after any number of them, a start of s bikes has become
    s + ``shift``, cut to ``low``..``high``.  So one pass serves all starts: those
    up to ``empty_to`` end the hour without bikes, those from ``full_from`` on
    without free docks.
    """
    def cut(x: Column) -> Column:
        return F.greatest(F.lit(0), F.least(x, capacity))

    hour = "struct<empty_to: int, full_from: int>"
    start = F.struct(F.lit(0).alias("shift"), F.lit(0).alias("low"), capacity.alias("high"),
                     F.array().cast(f"array<{hour}>").alias("hours"))

    def step(day: Column, change: Column) -> Column:
        shift, low, high = day["shift"] + change, cut(day["low"] + change), cut(day["high"] + change)
        empty_to = F.when(high == 0, capacity).when(low == 0, F.least(-shift, capacity)).otherwise(-1)
        full_from = (F.when(low == capacity, 0).when(high == capacity, F.greatest(capacity - shift, F.lit(0)))
                     .otherwise(capacity + 1))
        ends = F.struct(empty_to.alias("empty_to"), full_from.alias("full_from"))
        return F.struct(shift.alias("shift"), low.alias("low"), high.alias("high"),
                        F.concat(day["hours"], F.array(ends)).alias("hours"))

    return F.aggregate(changes, start, step, lambda day: day["hours"])


def best_starts(days: DataFrame) -> DataFrame:
    """The starting stock with the fewest outages over all of a station's days, and their number.

    ``days`` hold a station's ``capacity`` and the ``changes`` of one day in order.
    The outages change only at the ends of the ranges that ``outage_starts`` gives,
    so it is enough to add up steps there: at most one row for each possible stock.
    """
    hours = days.select(*STATION, "capacity", F.explode(
        outage_starts(F.col("changes"), F.col("capacity"))).alias("h"))
    steps = F.array(F.struct(F.lit(0).alias("at"), F.when(F.col("h.empty_to") >= 0, 1).otherwise(0).alias("by")),
                    F.struct((F.col("h.empty_to") + 1).alias("at"), F.when(F.col("h.empty_to") >= 0, -1).otherwise(0).alias("by")),
                    F.struct(F.col("h.full_from").alias("at"), F.lit(1).alias("by")))
    at = (hours.select(*STATION, "capacity", F.inline(steps)).filter("at <= capacity")
          .groupBy(*STATION, "at").agg(F.sum("by").alias("by")))
    upto = Window.partitionBy(*STATION).orderBy("at")
    outages = at.withColumn("outages", F.sum("by").over(upto))
    return (outages.groupBy(*STATION).agg(F.min(F.struct("outages", "at")).alias("_best"))
            .select(*STATION, F.col("_best.at").alias("best_start_bikes"),
                    F.col("_best.outages").alias("outage_hours_best")))


def long_term_fixes(stock: DataFrame, dim: DataFrame) -> DataFrame:
    """Outage hours of each station, the start that would avoid most, and the fix that follows.

    A station needs no fix without outages, other stocking if the best start
    halves them, else another capacity.
    """
    placed = dim.filter("capacity > 0").select(*STATION, "name", "capacity")
    rows = stock.filter("bikes_change is not null").join(placed, STATION)
    out = F.when((F.col(COUNTS[0]) == 0) | (F.col(COUNTS[1]) == 0), 1).otherwise(0)
    days = (rows.groupBy(*STATION, "name", "capacity", F.to_date(HOUR).alias("_date"))
            .agg(F.array_sort(F.collect_list(F.struct(HOUR, "bikes_change"))).alias("_hours"),
                 F.sum(out).alias("_out"))
            .select(*STATION, "name", "capacity", "_out", F.transform("_hours", lambda h: h["bikes_change"]).alias("changes")))
    days = written(days, "station_days")
    seen = days.groupBy(*STATION, "name", "capacity").agg(
        F.sum(F.size("changes")).alias("hours"), F.sum("_out").alias("outage_hours"))
    fix = (F.when(F.col("outage_hours") == 0, "none")
           .when(2 * F.col("outage_hours_best") <= F.col("outage_hours"), "rebalance")
           .otherwise("capacity"))
    worst = Window.partitionBy("network_id").orderBy(F.desc("outage_hours"), "station_id")
    return (seen.join(best_starts(days), STATION)
            .select("network_id", F.row_number().over(worst).alias("rank"), "station_id", "name",
                    "capacity", "hours", "outage_hours", "best_start_bikes", "outage_hours_best",
                    fix.alias("fix")))


STOCK_HISTORY_SQL = """with p as (
  select network_id, station_id, snapshot_ts, num_bikes_available, num_docks_available, 0 as rank_
  from status_history
  union all
  select network_id, station_id, snapshot_ts, num_bikes_available, num_docks_available, 1
  from (select *, row_number() over (partition by network_id, station_id, snapshot_ts
          order by ingested_at, payload, last_updated, ttl, num_bikes_available, num_docks_available,
                   is_installed, is_renting, is_returning, last_reported) as first_
        from status_snapshots where station_id is not null) t where first_ = 1),
h as (select p.*, date_trunc('hour', timezone(n.timezone, snapshot_ts)) as snapshot_hour_local
      from p join networks n on n.network_id = p.network_id),
s as (select network_id, station_id, snapshot_hour_local, snapshot_ts,
             case when num_bikes_available >= 0 then num_bikes_available end as num_bikes_available,
             case when num_docks_available >= 0 then num_docks_available end as num_docks_available
      from (select *, row_number() over (partition by network_id, station_id, snapshot_hour_local
                                         order by snapshot_ts desc, rank_ desc) as last_
            from h) t where last_ = 1),
stock as (select s.*, s.num_bikes_available - b.num_bikes_available as bikes_change
      from s left join s b on b.network_id = s.network_id and b.station_id = s.station_id
       and b.snapshot_hour_local = s.snapshot_hour_local - interval 1 hour)
select network_id, station_id, snapshot_hour_local, snapshot_ts, num_bikes_available,
       num_docks_available, bikes_change from stock"""

HOLIDAY_PROFILE_SQL = STOCK_HISTORY_SQL[:STOCK_HISTORY_SQL.rindex("\nselect")] + """,
d as (select *, cast(snapshot_hour_local as date) as day_,
             exists (select 1 from holidays h where h.network_id = stock.network_id
                     and h.date = cast(snapshot_hour_local as date)) as holiday_ from stock)
select network_id, station_id, cast(isodow(day_) as int) as iso_dow,
       count(distinct day_) filter (where holiday_) as holiday_days,
       count(distinct day_) filter (where not holiday_) as ordinary_days,
       cast(round(count(*) filter (where holiday_ and num_bikes_available = 0)
         / nullif(count(*) filter (where holiday_), 0), 4) as decimal(10, 4)) as holiday_empty_rate,
       cast(round(count(*) filter (where not holiday_ and num_bikes_available = 0)
         / nullif(count(*) filter (where not holiday_), 0), 4) as decimal(10, 4)) as ordinary_empty_rate,
       cast(round(count(*) filter (where holiday_ and num_docks_available = 0)
         / nullif(count(*) filter (where holiday_), 0), 4) as decimal(10, 4)) as holiday_full_rate,
       cast(round(count(*) filter (where not holiday_ and num_docks_available = 0)
         / nullif(count(*) filter (where not holiday_), 0), 4) as decimal(10, 4)) as ordinary_full_rate
from d group by network_id, station_id, isodow(day_)
having count(*) filter (where holiday_) > 0"""


RELIABILITY_TRENDS_SQL = STOCK_HISTORY_SQL[:STOCK_HISTORY_SQL.rindex("\nselect")] + """,
w as (select *, case when num_bikes_available > 0 and num_docks_available > 0 then 1 else 0 end as ok_
      from stock),
c as (select w.*, b.ok_ as then_ from w left join w b on b.network_id = w.network_id
       and b.station_id = w.station_id and b.snapshot_hour_local = w.snapshot_hour_local - interval 7 day)
select network_id, station_id, cast(date_trunc('week', snapshot_hour_local) as date) as week_start,
       count(*) as station_hours,
       cast(round(count(*) filter (where num_bikes_available = 0) / count(*), 4) as decimal(10, 4)) as empty_rate,
       cast(round(count(*) filter (where num_docks_available = 0) / count(*), 4) as decimal(10, 4)) as full_rate,
       cast(round(sum(ok_) / count(*), 4) as decimal(10, 4)) as service_level,
       count(then_) as compared_hours,
       cast(round(sum(ok_ - then_) / nullif(count(then_), 0), 4) as decimal(10, 4)) as service_change
from c group by network_id, station_id, date_trunc('week', snapshot_hour_local)"""
