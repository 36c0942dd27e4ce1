"""Van runs: the suggested moves of one donor station as a single tour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.functions.geo import haversine_km
from dockwise.operators.rebalance import POLL

STOP = "struct<receiver_station_id: string, bikes_dropped: int, leg_km: double, bikes_left: int>"


def nearest_stop_tour(stops: Column, lat: Column, lon: Column, load: Column) -> Column:
    """Visit the nearest open stop next, from (lat, lon) on; the tour as an array of stops.

    ``stops`` hold id, lat, lon and bikes; equal distances go to the smaller id.
    Each step takes one stop out of the open ones, so a tour ends after as many
    steps as it has stops, at most the number of receivers of one plan.
    """
    start = F.struct(lat.alias("lat"), lon.alias("lon"), load.alias("left"), stops.alias("open"),
                     F.array().cast(f"array<{STOP}>").alias("tour"))

    def step(van: Column, _: Column) -> Column:
        reach = F.transform(van["open"], lambda s: F.struct(
            haversine_km(van["lat"], van["lon"], s["lat"], s["lon"]).alias("km"), s["id"].alias("id"), s.alias("stop")))

        def drive(to: Column) -> Column:
            left = van["left"] - to["stop"]["bikes"]
            stop = F.struct(to["id"].alias("receiver_station_id"), to["stop"]["bikes"].alias("bikes_dropped"),
                            to["km"].alias("leg_km"), left.alias("bikes_left"))
            return F.struct(to["stop"]["lat"].alias("lat"), to["stop"]["lon"].alias("lon"), left.alias("left"),
                            F.filter(van["open"], lambda s: s["id"] != to["id"]).alias("open"),
                            F.concat(van["tour"], F.array(stop)).alias("tour"))

        # The one-element array names the chosen stop, so that it is looked up once.
        return F.transform(F.array(F.array_min(reach)), drive)[0]

    return F.aggregate(stops, start, step, lambda van: van["tour"])


def rebalance_routes(moves: DataFrame, dim: DataFrame) -> DataFrame:
    """One run for each donor of a plan: it loads all bikes the donor gives and serves every receiver once."""
    places = dim.select("network_id", "station_id", "lat", "lon")

    def at(role: str) -> DataFrame:
        return places.select("network_id", F.col("station_id").alias(f"{role}_station_id"),
                             F.col("lat").alias(f"_{role}_lat"), F.col("lon").alias(f"_{role}_lon"))

    stop = F.struct(F.col("receiver_station_id").alias("id"), F.col("_receiver_lat").alias("lat"),
                    F.col("_receiver_lon").alias("lon"), F.col("suggested_bikes_to_move").alias("bikes"))
    runs = (moves.join(at("receiver"), ["network_id", "receiver_station_id"])
            .join(at("donor"), ["network_id", "donor_station_id"])
            .groupBy(*POLL, "donor_station_id", "_donor_lat", "_donor_lon")
            .agg(F.collect_list(stop).alias("_stops"), F.sum("suggested_bikes_to_move").cast("int").alias("_load")))
    tour = nearest_stop_tour(F.col("_stops"), F.col("_donor_lat"), F.col("_donor_lon"), F.col("_load"))
    return (runs.select(*POLL, "donor_station_id", F.posexplode(tour).alias("_at", "_s"))
            .select(*POLL, "donor_station_id", (F.col("_at") + 1).alias("stop"), "_s.*"))
