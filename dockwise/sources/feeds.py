"""Landed feed documents: discovery, station information, station status and forecasts.

Documents arrive as rows ``(doc_id, network_id, feed, fetched_at,
landed_at, body)``.  Each parser is a per-row transformation: the envelope
is read with ``from_json`` keeping ``data.stations`` as an array of JSON
texts (so unknown fields survive in ``payload``), entries are parsed in a
higher-order ``transform`` and a document is judged good or bad from its
own entries with ``exists``, all without a shuffle.  ``posexplode`` then
gives one row per entry with its 0-based position.

``snapshot_ts`` of every parsed row is the document's ``fetched_at``, the
poller's clock, so replaying a document gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.coerce import json_flag
from dockwise.session import prepare_session

STATUS_FEED = "station_status"
INFO_FEED = "station_information"
FORECAST_FEED = "forecast"
DISCOVERY_FEED = "gbfs"

ENVELOPE = "last_updated BIGINT, ttl INT, data STRUCT<stations: ARRAY<STRING>>"
STATUS_ENTRY = ("station_id STRING, num_bikes_available INT, num_docks_available INT, "
                "last_reported BIGINT")
INFO_ENTRY = "station_id STRING, name STRING, lat DOUBLE, lon DOUBLE, capacity INT"
FLAGS = ["is_installed", "is_renting", "is_returning"]
FORECAST_BODY = ("list ARRAY<STRUCT<dt: BIGINT, main: STRUCT<temp: DOUBLE>, "
                 "wind: STRUCT<speed: DOUBLE>, weather: ARRAY<STRUCT<id: INT>>, "
                 "rain: STRUCT<`3h`: DOUBLE>, snow: STRUCT<`3h`: DOUBLE>>>")
DISCOVERY_BODY = "data MAP<STRING, STRUCT<feeds: ARRAY<STRUCT<name: STRING, url: STRING>>>>"

STATUS_PARSED_COLUMNS = [
    "doc_id", "entry_pos", "network_id", "snapshot_ts", "last_updated", "ttl", "station_id",
    "num_bikes_available", "num_docks_available", "is_installed", "is_renting",
    "is_returning", "last_reported", "payload",
]
INFO_PARSED_COLUMNS = [
    "doc_id", "entry_pos", "network_id", "snapshot_ts", "last_updated", "ttl", "station_id",
    "name", "lat", "lon", "capacity", "payload",
]
FORECAST_PARSED_COLUMNS = [
    "doc_id", "entry_pos", "network_id", "fetched_at", "hour_ts", "temperature_c",
    "precipitation_mm", "wind_speed", "weather_code",
]


def _envelope(docs: DataFrame) -> DataFrame:
    env = F.from_json(F.col("body"), ENVELOPE)
    return docs.withColumn("_env", env)


def _envelope_problem() -> Column:
    """Reason a station document's envelope is unusable, or NULL."""
    body = F.col("body")
    return (F.when(body.isNull(), "body is NULL")
            .when(F.trim(body) == "", "body is empty")
            .when(F.col("_env").isNull() | F.try_parse_json(body).isNull(), "body is not valid JSON")
            .when(F.col("_env.last_updated").isNull(), "no last_updated")
            .when(F.col("_env.data.stations").isNull(), "no data.stations"))


def _status_entries() -> Column:
    def one(x):
        e, v = x["e"], x["v"]
        f = F.from_json(e, STATUS_ENTRY)
        fields = {"payload": e, "station_id": f["station_id"],
                  "num_bikes_available": f["num_bikes_available"],
                  "num_docks_available": f["num_docks_available"],
                  "last_reported": f["last_reported"]}
        bad = F.lit(False)
        for flag in FLAGS:
            value, unreadable = json_flag(v, flag)
            fields[flag] = value
            bad = bad | unreadable
        fields["_bad_flag"] = bad
        return F.struct(*[c.alias(k) for k, c in fields.items()])

    with_variant = F.transform(F.col("_env.data.stations"),
                               lambda e: F.struct(e.alias("e"), F.try_parse_json(e).alias("v")))
    return F.transform(with_variant, one)


JUDGED_COLUMNS = ["doc_id", "network_id", "feed", "fetched_at", "landed_at", "last_updated",
                  "ttl", "_entries", "reason", "missing_id"]


def _compact(judged: DataFrame) -> DataFrame:
    """Keep what later steps need: the raw body and envelope are dropped."""
    return judged.select(*[c for c in JUDGED_COLUMNS if c not in ("last_updated", "ttl")],
                         F.col("_env.last_updated").alias("last_updated"),
                         F.col("_env.ttl").alias("ttl")).select(*JUDGED_COLUMNS)


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents over the cluster when they arrive in fewer partitions than cores.

    A few large documents in one small file would otherwise be parsed by a
    single task; hashing on ``doc_id`` keeps the split deterministic on retry.
    """
    n = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(n, "doc_id") if docs.rdd.getNumPartitions() < n else docs


def judge_status_docs(docs: DataFrame) -> DataFrame:
    """Status documents with parsed entries and a ``reason`` (NULL when good).

    A document is bad if its envelope is unusable or a flag cannot be read;
    ``missing_id`` tells whether some entry lacks ``station_id`` (loading
    rejects those documents too, parsing keeps their rows).
    """
    prepare_session(docs.sparkSession)
    judged = (_envelope(docs.filter(F.col("feed") == STATUS_FEED))
              .withColumn("_entries", _status_entries()))
    reason = F.coalesce(_envelope_problem(),
                        F.when(F.exists("_entries", lambda x: x["_bad_flag"]),
                               "unreadable flag"))
    missing = F.coalesce(F.exists("_entries", lambda x: x["station_id"].isNull()), F.lit(False))
    return _compact(judged.withColumn("reason", reason).withColumn("missing_id", missing))


def _info_entries() -> Column:
    def one(e):
        f = F.from_json(e, INFO_ENTRY)
        return F.struct(e.alias("payload"), *[f[c].alias(c) for c in
                                              ["station_id", "name", "lat", "lon", "capacity"]])

    return F.transform(F.col("_env.data.stations"), one)


def judge_info_docs(docs: DataFrame) -> DataFrame:
    prepare_session(docs.sparkSession)
    judged = (_envelope(docs.filter(F.col("feed") == INFO_FEED))
              .withColumn("_entries", _info_entries()))
    missing = F.coalesce(F.exists("_entries", lambda x: x["station_id"].isNull()), F.lit(False))
    return _compact(judged.withColumn("reason", _envelope_problem())
                    .withColumn("missing_id", missing))


def _explode(judged: DataFrame, columns: list[str]) -> DataFrame:
    """One row per entry of the good documents.

    Bad documents explode a NULL array (no rows) instead of being filtered
    out: a filter on the parse result would be pushed below the exchange and
    the parse would run twice.
    """
    good = F.when(F.col("reason").isNull(), F.col("_entries"))
    return (judged.select("*", F.posexplode(good).alias("entry_pos", "_e"))
            .select("doc_id", "entry_pos", "network_id", F.col("fetched_at").alias("snapshot_ts"),
                    "last_updated", "ttl", "_e.*", "landed_at", "missing_id")
            .select(*columns, "landed_at", "missing_id"))


def parse_station_status(docs: DataFrame) -> DataFrame:
    """One row per station entry of every good status document."""
    judged = judge_status_docs(spread(docs.filter(F.col("feed") == STATUS_FEED)))
    return _explode(judged, STATUS_PARSED_COLUMNS).select(*STATUS_PARSED_COLUMNS)


def parse_station_info(docs: DataFrame) -> DataFrame:
    """One row per station entry of every good information document."""
    judged = judge_info_docs(spread(docs.filter(F.col("feed") == INFO_FEED)))
    return _explode(judged, INFO_PARSED_COLUMNS).select(*INFO_PARSED_COLUMNS)


def loadable_status_entries(judged: DataFrame) -> DataFrame:
    """Entries of judged status documents fit to load (no entry without an id), with landed_at."""
    rows = _explode(judged, STATUS_PARSED_COLUMNS)
    return rows.filter(~F.col("missing_id")).drop("missing_id")


def loadable_info_entries(judged: DataFrame) -> DataFrame:
    rows = _explode(judged, INFO_PARSED_COLUMNS)
    return rows.filter(~F.col("missing_id")).drop("missing_id")


def rejected_station_docs(*judged: DataFrame) -> DataFrame:
    """Judged station documents that loading rejects, with the reason."""
    out = None
    for j in judged:
        reason = F.coalesce(F.col("reason"),
                            F.when(F.col("missing_id"), "entry without station_id"))
        part = (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select("doc_id", "network_id", "feed", "fetched_at", "landed_at", "reason"))
        out = part if out is None else out.unionByName(part)
    return out


def judge_forecast_docs(docs: DataFrame) -> DataFrame:
    prepare_session(docs.sparkSession)
    body = F.col("body")
    parsed = F.from_json(body, FORECAST_BODY)
    judged = docs.filter(F.col("feed") == FORECAST_FEED).withColumn("_b", parsed)
    reason = (F.when(body.isNull(), "body is NULL")
              .when(judged["_b"].isNull() | F.try_parse_json(body).isNull(),
                    "body is not valid JSON")
              .when(F.col("_b.list").isNull(), "no list")
              .when(F.size("_b.list") == 0, "empty list"))
    return judged.withColumn("reason", reason)


def parse_forecast(docs: DataFrame) -> DataFrame:
    """One row per forecast point of every good forecast document.

    precipitation_mm is rain plus snow over three hours, each 0 when absent.
    """
    j = judge_forecast_docs(docs)
    p = F.col("_p")
    good = F.when(F.col("reason").isNull(), F.col("_b.list"))
    return (j.select("doc_id", "network_id", "fetched_at", "landed_at",
                     F.posexplode(good).alias("entry_pos", "_p"))
            .select("doc_id", "entry_pos", "network_id", "fetched_at",
                    F.timestamp_seconds(p["dt"]).alias("hour_ts"),
                    p["main"]["temp"].alias("temperature_c"),
                    (F.coalesce(p["rain"]["3h"], F.lit(0.0))
                     + F.coalesce(p["snow"]["3h"], F.lit(0.0))).alias("precipitation_mm"),
                    p["wind"]["speed"].alias("wind_speed"),
                    F.get(p["weather"], 0)["id"].alias("weather_code"),
                    "landed_at"))


def rejected_forecast_docs(docs: DataFrame) -> DataFrame:
    return (judge_forecast_docs(docs).filter(F.col("reason").isNotNull())
            .select("doc_id", "network_id", "feed", "fetched_at", "landed_at", "reason"))


REQUIRED_FEEDS = (INFO_FEED, STATUS_FEED)


def _newest_discovery(docs: DataFrame) -> DataFrame:
    w = Window.partitionBy("network_id").orderBy(F.col("fetched_at").desc(),
                                                 F.col("doc_id").desc())
    return (docs.filter(F.col("feed") == DISCOVERY_FEED)
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1))


def _discovery_language(preferred: str | None) -> Column:
    data = F.col("_d.data")
    keys = F.map_keys(data)
    pick = F.when(F.array_contains(keys, "en"), F.lit("en")).otherwise(F.get(keys, 0))
    if preferred is not None:
        pick = F.when(F.array_contains(keys, F.lit(preferred)), F.lit(preferred)).otherwise(pick)
    return pick


def judge_discovery(docs: DataFrame, preferred_language: str | None = None) -> DataFrame:
    """Each network's newest discovery document with its language, feeds and problem."""
    prepare_session(docs.sparkSession)
    newest = _newest_discovery(docs).withColumn("_d", F.from_json("body", DISCOVERY_BODY))
    lang = _discovery_language(preferred_language)
    # The first entry for a language key wins if a key repeats (maps keep document order).
    feeds = F.filter(F.map_entries(F.col("_d.data")), lambda kv: kv["key"] == F.col("language"))
    picked = newest.withColumn("language", lang).withColumn(
        "_feeds", F.get(feeds, 0)["value"]["feeds"])
    names = F.transform(F.coalesce(F.col("_feeds"), F.array()), lambda f: f["name"])
    reason = (F.when(F.col("body").isNull() | F.try_parse_json("body").isNull()
                     | F.col("_d").isNull(), "unreadable document")
              .when(F.col("_d.data").isNull() | (F.size(F.map_keys("_d.data")) == 0),
                    "missing or empty data")
              .when(~F.array_contains(names, INFO_FEED) | ~F.array_contains(names, STATUS_FEED),
                    "no station_information or station_status feed"))
    return picked.withColumn("reason", reason)


def feed_discovery(docs: DataFrame, preferred_language: str | None = None) -> DataFrame:
    """Feed URLs of each network in the chosen language; a repeated name keeps its last URL."""
    good = judge_discovery(docs, preferred_language).filter(F.col("reason").isNull())
    listed = good.select("network_id", "fetched_at", "language",
                         F.posexplode("_feeds").alias("_pos", "_f"))
    return (listed.groupBy("network_id", "fetched_at", "language",
                           F.col("_f.name").alias("feed_name"))
            .agg(F.max_by(F.col("_f.url"), F.col("_pos")).alias("url")))


def discovery_errors(docs: DataFrame, preferred_language: str | None = None) -> DataFrame:
    """Networks whose newest discovery document is unusable, with the reason."""
    return (judge_discovery(docs, preferred_language).filter(F.col("reason").isNotNull())
            .select("network_id", "doc_id", "fetched_at", "reason"))


_STATION_DOCS_SQL = """
{p}d as (select *, json_valid(body) as valid_ from feed_docs where feed = '{feed}'),
{p}e as (select *, case when body is null then 'body is NULL'
                     when trim(body) = '' then 'body is empty'
                     when not coalesce(valid_, false) then 'body is not valid JSON'
                     when json_type(body, '$.last_updated') is null
                       or json_type(body, '$.last_updated') = 'NULL' then 'no last_updated'
                     when coalesce(json_type(body, '$.data.stations'), 'NULL') <> 'ARRAY'
                       then 'no data.stations' end as reason_
      from {p}d),
{p}x as (select doc_id, network_id, fetched_at, landed_at, reason_,
             cast(json_extract(body, '$.last_updated') as bigint) as last_updated,
             try_cast(json_extract(body, '$.ttl') as int) as ttl,
             json_extract(body, '$.data.stations[*]') as l_
      from {p}e where reason_ is null),
{p}entries as (select doc_id, network_id, fetched_at, landed_at, last_updated, ttl,
                   unnest(l_) as e, unnest(generate_series(0, len(l_) - 1)) as entry_pos
            from {p}x)"""


def _flag_sql(f: str) -> str:
    t = f"json_type(e, '$.{f}')"
    s = f"json_extract_string(e, '$.{f}')"
    return (f"case when {t} is null or {t} = 'NULL' then null when {t} = 'BOOLEAN' then "
            f"case when {s} = 'true' then 1 else 0 end "
            f"else try_cast(trunc(try_cast({s} as decimal(38,9))) as int) end")


def _flag_bad_sql(f: str) -> str:
    t = f"json_type(e, '$.{f}')"
    return f"({t} is not null and {t} <> 'NULL' and ({_flag_sql(f)}) is null)"


_STATUS_ROWS_SQL = "with " + _STATION_DOCS_SQL.format(feed=STATUS_FEED, p="") + f""",
rows_ as (select doc_id, cast(entry_pos as int) as entry_pos, network_id,
                 fetched_at as snapshot_ts, last_updated, ttl,
                 json_extract_string(e, '$.station_id') as station_id,
                 try_cast(json_extract(e, '$.num_bikes_available') as int) as num_bikes_available,
                 try_cast(json_extract(e, '$.num_docks_available') as int) as num_docks_available,
                 {_flag_sql('is_installed')} as is_installed,
                 {_flag_sql('is_renting')} as is_renting,
                 {_flag_sql('is_returning')} as is_returning,
                 try_cast(json_extract(e, '$.last_reported') as bigint) as last_reported,
                 cast(e as varchar) as payload, landed_at,
                 {_flag_bad_sql('is_installed')} or {_flag_bad_sql('is_renting')}
                   or {_flag_bad_sql('is_returning')} as bad_flag_
          from entries),
good_status as (select * from rows_ where doc_id not in
                  (select doc_id from rows_ where bad_flag_))"""

PARSE_STATION_STATUS_SQL = _STATUS_ROWS_SQL + """
select doc_id, entry_pos, network_id, snapshot_ts, last_updated, ttl, station_id,
       num_bikes_available, num_docks_available, is_installed, is_renting, is_returning,
       last_reported, payload
from good_status"""

_INFO_ROWS_SQL = _STATION_DOCS_SQL.format(feed=INFO_FEED, p="i_") + """,
info_rows as (
  select doc_id, cast(entry_pos as int) as entry_pos, network_id, fetched_at as snapshot_ts,
       last_updated, ttl, json_extract_string(e, '$.station_id') as station_id,
       json_extract_string(e, '$.name') as name,
       try_cast(json_extract(e, '$.lat') as double) as lat,
       try_cast(json_extract(e, '$.lon') as double) as lon,
       try_cast(json_extract(e, '$.capacity') as int) as capacity,
       cast(e as varchar) as payload, landed_at
  from i_entries)"""

PARSE_STATION_INFO_SQL = "with " + _STATION_DOCS_SQL.format(feed=INFO_FEED, p="") + """
select doc_id, cast(entry_pos as int) as entry_pos, network_id, fetched_at as snapshot_ts,
       last_updated, ttl, json_extract_string(e, '$.station_id') as station_id,
       json_extract_string(e, '$.name') as name,
       try_cast(json_extract(e, '$.lat') as double) as lat,
       try_cast(json_extract(e, '$.lon') as double) as lon,
       try_cast(json_extract(e, '$.capacity') as int) as capacity,
       cast(e as varchar) as payload
from entries"""

_FORECAST_ROWS_SQL = """with f_d as (select *, json_valid(body) as valid_ from feed_docs
                                   where feed = 'forecast'),
f_x as (select *, json_extract(body, '$.list[*]') as l_ from f_d
      where body is not null and coalesce(valid_, false)
        and json_type(body, '$.list') = 'ARRAY' and json_array_length(body, '$.list') > 0),
f_p as (select doc_id, network_id, fetched_at, landed_at, unnest(l_) as e,
             unnest(generate_series(0, len(l_) - 1)) as entry_pos from f_x),
points as (
  select doc_id, cast(entry_pos as int) as entry_pos, network_id, fetched_at,
         to_timestamp(cast(json_extract(e, '$.dt') as bigint)) as hour_ts,
         try_cast(json_extract(e, '$.main.temp') as double) as temperature_c,
         coalesce(try_cast(json_extract(e, '$.rain."3h"') as double), 0.0)
           + coalesce(try_cast(json_extract(e, '$.snow."3h"') as double), 0.0)
           as precipitation_mm,
         try_cast(json_extract(e, '$.wind.speed') as double) as wind_speed,
         try_cast(json_extract(e, '$.weather[0].id') as int) as weather_code, landed_at
  from f_p)"""

PARSE_FORECAST_SQL = _FORECAST_ROWS_SQL + """
select doc_id, entry_pos, network_id, fetched_at, hour_ts, temperature_c, precipitation_mm,
       wind_speed, weather_code from points"""

FEED_DISCOVERY_SQL = """
with d as (select *, row_number() over (partition by network_id
                                        order by fetched_at desc, doc_id desc) as rn_
           from feed_docs where feed = 'gbfs'),
n as (select * from d where rn_ = 1 and body is not null and coalesce(json_valid(body), false)
        and json_type(body, '$.data') = 'OBJECT'),
k as (select *, json_keys(body, '$.data') as keys_ from n),
l as (select *, case when list_contains(keys_, 'en') then 'en' else keys_[1] end as language
      from k where len(keys_) > 0),
f as (select network_id, fetched_at, language,
             cast(json_extract(body, '$.data."' || language || '".feeds') as json[]) as l_
      from l),
e as (select network_id, fetched_at, language, unnest(l_) as f_,
             unnest(generate_series(0, len(l_) - 1)) as pos from f),
named as (select network_id, fetched_at, language, json_extract_string(f_, '$.name') as feed_name,
                 json_extract_string(f_, '$.url') as url, pos from e),
usable as (select network_id from named group by 1
           having count(*) filter (where feed_name = 'station_information') > 0
              and count(*) filter (where feed_name = 'station_status') > 0)
select network_id, fetched_at, language, feed_name, arg_max(url, pos) as url
from named where network_id in (select network_id from usable)
group by network_id, fetched_at, language, feed_name"""
