"""Station neighbourhoods and areas: pairs within a distance, and connected components.

Pairs are found with a spatial equi-join, not a cross join: each station
is put in a cube cell of the unit sphere's 3-D embedding whose edge is the
chord of ``max_km``; a station's partners can only lie in the 27 cells
around its own, so one side is exploded to those cells and joined on
``(network_id, cell)``.  Work is proportional to the stations of nearby
cells, and the exact haversine test decides membership.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.geo import grid_cell, haversine_km, neighbour_cells
from dockwise.operators.sqlparts import (
    CONFORMED_INFO_CTE,
    CONFORMED_STATUS_CTE,
    DIM_STATION_CTE,
    with_ctes,
)
from dockwise.session import cut_lineage, written


def station_neighbours(dim: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Ordered pairs of different stations of one network within max_km."""
    placed = (dim.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select("network_id", "station_id", "lat", "lon",
                      grid_cell(F.col("lat"), F.col("lon"), max_km).alias("cell")))
    home = placed.select("network_id", "station_id", "lat", "lon", "cell")
    probe = placed.select("network_id", F.col("station_id").alias("neighbour_id"),
                          F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
                          F.explode(neighbour_cells(F.col("cell"))).alias("cell"))
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
    return (home.join(probe, ["network_id", "cell"])
            .filter(F.col("station_id") != F.col("neighbour_id"))
            .withColumn("distance_km", dist)
            .filter(F.col("distance_km") <= max_km)
            .select("network_id", "station_id", "neighbour_id", "distance_km"))


def station_components(dim: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connected components of the neighbour graph, labelled by their smallest station id.

    Label propagation with pointer jumping: each round a station takes the
    smallest label among itself and its neighbours, then the label of its
    label, until no label changes.  A chain of stations can need as many
    rounds as it has links; each is two joins and an aggregate, and the labels
    are checkpointed, so a lost executor recomputes one round only.
    """
    nodes = (dim.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("network_id", "station_id"))
    edges = neighbours.select("network_id", "station_id", "neighbour_id")
    labels = nodes.withColumn("label", F.col("station_id"))
    while True:
        via_edges = (edges.join(labels.select("network_id", F.col("station_id").alias("neighbour_id"),
                                              F.col("label").alias("n_label")),
                                ["network_id", "neighbour_id"])
                     .groupBy("network_id", "station_id").agg(F.min("n_label").alias("n_label")))
        spread = (labels.join(via_edges, ["network_id", "station_id"], "left")
                  .select("network_id", "station_id",
                          F.least("label", F.coalesce("n_label", "label")).alias("label")))
        jumped = (spread.alias("a")
                  .join(spread.alias("b"),
                        (F.col("a.network_id") == F.col("b.network_id"))
                        & (F.col("a.label") == F.col("b.station_id")), "left")
                  .select(F.col("a.network_id").alias("network_id"),
                          F.col("a.station_id").alias("station_id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = cut_lineage(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), ["network_id", "station_id"])
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("network_id", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, ["network_id", "label"])
            .select("network_id", "station_id", F.col("label").alias("component_id"),
                    "component_size"))


_PLACED_SQL = with_ctes(CONFORMED_INFO_CTE, DIM_STATION_CTE, """placed as (
  select network_id, station_id, lat, lon from dim_station
  where lat is not null and lon is not null)""", """pairs as (
  select * from (
    select a.network_id, a.station_id, b.station_id as neighbour_id,
           6371.0 * 2 * atan2(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)),
             sqrt(1 - (pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
             as distance_km
    from placed a join placed b on a.network_id = b.network_id and a.station_id <> b.station_id) t
  where distance_km <= 2.0)""")

STATION_NEIGHBOURS_SQL = _PLACED_SQL + "select * from pairs"

STATION_COMPONENTS_SQL = _PLACED_SQL.replace("with ", "with recursive ", 1) + """,
reach(network_id, station_id, other) as (
  select network_id, station_id, station_id from placed
  union
  select r.network_id, r.station_id, p.neighbour_id
  from reach r join pairs p on p.network_id = r.network_id and p.station_id = r.other),
comp as (select network_id, station_id, min(other) as component_id from reach group by all)
select c.network_id, c.station_id, c.component_id,
       count(*) over (partition by c.network_id, c.component_id) as component_size
from comp c"""


def _nearest_centre(pts: DataFrame, centres: DataFrame, feats: list[str]) -> DataFrame:
    """Each station's nearest centre of its own network (squared distance over ``feats``).

    Centres are searched in the 3 x 3 block of grid cells (edge ``g`` km, set
    per network) around the station.  A centre outside the block is more
    than ``g`` away in position alone, so a best candidate closer than ``g``
    is the true nearest; stations without one are searched exactly against
    all centres of their network.  Work per station stays near constant
    instead of growing with the number of areas.
    """
    c = centres.select("network_id", "area", "cx", "cy",
                       *[F.col(f).alias(f"c_{f}") for f in feats])
    d2 = sum((F.col(f) - F.col(f"c_{f}")) ** 2 for f in feats)
    pick = F.min_by(F.struct("area", "_d2"), F.struct("_d2", "area"))
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    block = F.flatten(F.transform(steps, lambda dx: F.transform(
        steps, lambda dy: F.struct((F.col("px") + dx).alias("cx"), (F.col("py") + dy).alias("cy")))))
    near = (pts.select("network_id", "station_id", "g", *feats, F.explode(block).alias("cell"))
            .select("*", "cell.cx", "cell.cy").drop("cell")
            .join(c, ["network_id", "cx", "cy"])
            .withColumn("_d2", d2)
            .groupBy("network_id", "station_id", "g").agg(pick.alias("b"))
            .filter(F.col("b._d2") < F.col("g") * F.col("g"))
            .select("network_id", "station_id", F.col("b.area").alias("area")))
    rest = pts.join(near.select("network_id", "station_id"), ["network_id", "station_id"],
                    "left_anti")
    far = (rest.select("network_id", "station_id", *feats)
           .join(c.drop("cx", "cy"), "network_id")
           .withColumn("_d2", d2)
           .groupBy("network_id", "station_id").agg(pick.alias("b"))
           .select("network_id", "station_id", F.col("b.area").alias("area")))
    return near.unionByName(far)


def station_area_clusters(dim: DataFrame, fact: DataFrame, networks: DataFrame,
                          stations_per_area: int = 15, rate_weight_km: float = 2.0,
                          rounds: int = 12) -> DataFrame:
    """Service areas: k-means per network over position and emptiness/fullness pattern.

    Features are the station's position in km around the network centre and
    its overall empty and full rates (scaled so a rate difference of 1 weighs
    like ``rate_weight_km``).  Each network gets ``ceil(stations / stations_per_area)``
    areas.  All networks are clustered at once: assignment searches a
    station's neighbouring grid cells for centres (``_nearest_centre``), the
    update is an aggregate keyed by (network, area), and each round is
    checkpointed.  Starting centres are the stations with the smallest hash
    of their id, so runs are reproducible.
    """

    usage = (fact.groupBy("network_id", "station_id")
             .agg(F.avg(F.when(F.col("num_bikes_available") == 0, 1.0).otherwise(0.0))
                  .alias("empty_rate"),
                  F.avg(F.when(F.col("num_docks_available") == 0, 1.0).otherwise(0.0))
                  .alias("full_rate")))
    centre = F.broadcast(networks.select("network_id", "center_lat", "center_lon"))
    pts = (dim.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .join(usage, ["network_id", "station_id"], "left").join(centre, "network_id")
           .select("network_id", "station_id", "lat", "lon",
                   F.coalesce("empty_rate", F.lit(0.0)).alias("empty_rate"),
                   F.coalesce("full_rate", F.lit(0.0)).alias("full_rate"),
                   ((F.col("lon") - F.col("center_lon")) * F.cos(F.radians("center_lat"))
                    * 111.32).alias("x"),
                   ((F.col("lat") - F.col("center_lat")) * 110.57).alias("y"))
           .withColumn("u", F.col("empty_rate") * rate_weight_km)
           .withColumn("v", F.col("full_rate") * rate_weight_km))
    # Per network: k areas and a grid edge of about 1.5 area widths.
    sizing = (pts.groupBy("network_id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   ((F.max("x") - F.min("x") + 1.0) * (F.max("y") - F.min("y") + 1.0)).alias("_a"))
              .select("network_id",
                      F.ceil(F.col("_n") / stations_per_area).cast("int").alias("_k"),
                      (F.sqrt(F.col("_a") / F.ceil(F.col("_n") / stations_per_area)) * 1.5)
                      .alias("g")))
    pts = cut_lineage(pts.join(F.broadcast(sizing), "network_id")
                      .withColumn("px", F.floor(F.col("x") / F.col("g")))
                      .withColumn("py", F.floor(F.col("y") / F.col("g"))))
    order = Window.partitionBy("network_id").orderBy(F.xxhash64("station_id"), "station_id")
    feats = ["x", "y", "u", "v"]
    centres = (pts.withColumn("area", F.row_number().over(order) - 1)
               .filter(F.col("area") < F.col("_k"))
               .select("network_id", "area", "g", *feats))
    assigned = None
    for _ in range(rounds):
        located = (centres.withColumn("cx", F.floor(F.col("x") / F.col("g")))
                   .withColumn("cy", F.floor(F.col("y") / F.col("g"))))
        assigned = cut_lineage(_nearest_centre(pts, located, feats))
        centres = cut_lineage(pts.join(assigned, ["network_id", "station_id"])
                              .groupBy("network_id", "area")
                              .agg(F.first("g").alias("g"), *[F.avg(f).alias(f) for f in feats]))
    out = pts.join(assigned, ["network_id", "station_id"])
    size = Window.partitionBy("network_id", "area")
    return out.select(
        "network_id", "station_id", F.col("area").cast("int").alias("area_id"),
        F.count(F.lit(1)).over(size).alias("area_size"),
        F.avg("lat").over(size).alias("area_lat"), F.avg("lon").over(size).alias("area_lon"),
        "empty_rate", "full_rate")


def worst_periods_by_area(fact: DataFrame, stations: DataFrame, n: int = 10) -> DataFrame:
    """Per network, the n worst (area, day type, local hour) periods by unavailability.

    ``stations`` names the area of each station (``area_id``); a period's rates
    are fractions of all its snapshot rows.  Worst means the highest
    share of rows that are empty or full (1 - service level), ties by more
    rows, then area and hour.
    """
    from dockwise.functions.health import health_rate_aggs, is_healthy

    day_type = F.when(F.col("iso_dow").isin(6, 7), "weekend").otherwise("weekday")
    rows = (fact.join(stations.select("network_id", "station_id", "area_id"),
                      ["network_id", "station_id"])
            .withColumn("day_type", day_type))
    periods = (rows.groupBy("network_id", "area_id", "day_type", "hour_of_day")
               .agg(F.count_distinct("station_id").alias("stations"),
                    F.count(F.lit(1)).alias("snapshot_count"),
                    (F.lit(1.0) - F.avg(is_healthy())).alias("_bad"),
                    *health_rate_aggs()))
    w = Window.partitionBy("network_id").orderBy(
        F.col("_bad").desc(), F.col("snapshot_count").desc(), "area_id", "day_type",
        "hour_of_day")
    return (periods.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("network_id", "rank", "area_id", "day_type", "hour_of_day", "stations",
                    "snapshot_count", "empty_rate", "full_rate", "service_level"))



def poll_blocks(conformed: DataFrame, poll_times: DataFrame) -> DataFrame:
    """One row per station and 64 polls of its network: which polls found it without or with bikes and docks.

    Each column holds a bit for every poll, so stations are compared 64 polls at a time.
    """
    number = F.row_number().over(Window.partitionBy("network_id").orderBy("snapshot_ts")) - 1
    slots = written(poll_times.filter("snapshot_ts is not null").withColumn("_n", number)
                    .select("network_id", "snapshot_ts", F.floor(F.col("_n") / 64).alias("block"), (F.col("_n") % 64).alias("_bit")),
                    "poll_slots")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.coalesce("_bit", F.lit(0)))
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    on = {"no_bikes": b == 0, "no_docks": d == 0, "bikes": b > 0, "docks": d > 0}
    return (conformed.join(slots, ["network_id", "snapshot_ts"], "left").groupBy("network_id", "station_id", "block")
            .agg(*[F.bit_or(F.when(c, bit).otherwise(F.lit(0).cast("long"))).alias(n) for n, c in on.items()]))


def nearest_offers(near: DataFrame) -> DataFrame:
    """Outages of ``near`` that its neighbours leave open, and what the others found: polls and summed distance.

    ``near`` has a row for each neighbour; a poll counts with the nearest one that helps.
    """
    def step(left: Column, n: Column) -> Column:
        empty, full = left["no_bikes"].bitwiseAND(n["bikes"]), left["no_docks"].bitwiseAND(n["docks"])
        return F.struct(left["no_bikes"].bitwiseXOR(empty).alias("no_bikes"), left["no_docks"].bitwiseXOR(full).alias("no_docks"),
                        (left["empty_found"] + F.bit_count(empty)).alias("empty_found"), (left["full_found"] + F.bit_count(full)).alias("full_found"),
                        (left["empty_km"] + F.bit_count(empty) * n["distance_km"]).alias("empty_km"),
                        (left["full_km"] + F.bit_count(full) * n["distance_km"]).alias("full_km"))

    start = F.struct("no_bikes", "no_docks", *[F.lit(0).alias(c) for c in ("empty_found", "full_found")],
                     *[F.lit(0.0).alias(c) for c in ("empty_km", "full_km")])
    return (near.groupBy("network_id", "station_id", "block", "no_bikes", "no_docks")
            .agg(F.array_sort(F.collect_list(F.struct("distance_km", "bikes", "docks"))).alias("_near"))
            .select("network_id", "station_id", "block", F.aggregate("_near", start, step).alias("_left"))
            .select("network_id", "station_id", "block", "_left.*"))


def outage_alternatives(conformed: DataFrame, dim: DataFrame, neighbours: DataFrame, poll_times: DataFrame) -> DataFrame:
    """How often a station's outage leaves no other station nearby to use, and how far the nearest is.

    An outage is a poll at which a placed station has no bikes (``empty``) or no
    free docks (``full``); an alternative is a neighbour that has some at that poll.
    Most outages find one among the nearest few neighbours, so these are asked first
    and the next ones, four times as many, only about outages that are still open.
    """
    station = ["network_id", "station_id"]
    blocks = written(poll_blocks(conformed, poll_times), "poll_blocks")
    placed = dim.filter("lat is not null and lon is not null").select(*station)
    outages = (blocks.filter("no_bikes <> 0 or no_docks <> 0").join(placed, station, "left_semi")
               .select(*station, "block", "no_bikes", "no_docks"))
    offers = (blocks.filter("bikes <> 0 or docks <> 0")
              .select("network_id", F.col("station_id").alias("neighbour_id"), "block", "bikes", "docks"))
    closest = Window.partitionBy(*station).orderBy("distance_km", "neighbour_id")
    ranked = written(neighbours.withColumn("_rank", F.row_number().over(closest)), "ranked_neighbours")
    totals = outages.select(*station, F.bit_count("no_bikes").alias("empty"), F.bit_count("no_docks").alias("full"),
                            *[F.lit(0).alias(c) for c in ("empty_found", "full_found")], *[F.lit(0.0).alias(c) for c in ("empty_km", "full_km")])
    left, first, last = outages, 1, 4
    while ranked.filter(F.col("_rank") >= first).take(1):
        asked = left.join(ranked.filter(F.col("_rank").between(first, last)), station)
        # Neighbours without an offer stay in, so that an outage stays open until all have been asked.
        near = asked.join(offers, ["network_id", "neighbour_id", "block"], "left").fillna(0, ["bikes", "docks"])
        found = written(nearest_offers(near), "nearest_offers")
        totals = totals.unionByName(found.drop("block", "no_bikes", "no_docks").withColumns({"empty": F.lit(0), "full": F.lit(0)}))
        left = found.filter("no_bikes <> 0 or no_docks <> 0").select(outages.columns)
        first, last = last + 1, last * 4
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("polls"), F.col(f"{k}_found").alias("found"), F.col(f"{k}_km").alias("km"))
                      for k in ("empty", "full")])
    return (totals.groupBy(*station).agg(*[F.sum(c).alias(c) for c in totals.columns if c not in station])
            .select(*station, F.inline(kinds)).filter("polls > 0")
            .select(*station, "kind", F.col("polls").alias("outage_polls"), (F.col("polls") - F.col("found")).alias("stranded_polls"),
                    F.when(F.col("found") > 0, F.col("km") / F.col("found")).alias("mean_detour_km")))


OUTAGE_ALTERNATIVES_SQL = _PLACED_SQL.rstrip() + ",\n" + CONFORMED_STATUS_CTE + """,
outage as (
  select network_id, station_id, snapshot_ts, 'empty' as kind from conformed_status where num_bikes_available = 0
  union all
  select network_id, station_id, snapshot_ts, 'full' from conformed_status where num_docks_available = 0),
nearest as (
  select o.network_id, o.station_id, o.kind, o.snapshot_ts,
         (select min(p.distance_km) from pairs p join conformed_status s
            on s.network_id = p.network_id and s.station_id = p.neighbour_id
          where p.network_id = o.network_id and p.station_id = o.station_id and s.snapshot_ts = o.snapshot_ts
            and case o.kind when 'empty' then s.num_bikes_available else s.num_docks_available end > 0) as km
  from outage o join placed d on d.network_id = o.network_id and d.station_id = o.station_id)
select network_id, station_id, kind, count(*) as outage_polls, count(*) - count(km) as stranded_polls,
       avg(km) as mean_detour_km
from nearest group by network_id, station_id, kind"""
