"""Overnight moves, replayed days and unusual demand against plain versions.  Rows made here are made up for the test."""

import datetime as dt
import itertools
import random
import time

import numpy as np

from dockwise.operators import  timeline
from tests.test_history import km


def plain_moves(stations, stock):
    """The greedy plan over the stations that have started: {(receiver, donor): bikes}."""
    cap = {s: stations[s][2] for s in stock}
    receivers = sorted((s for s in stock if stock[s] <= 2), key=lambda s: (stock[s], -cap[s], s))[:20]
    donors = sorted((s for s in stock if cap[s] - stock[s] <= 2), key=lambda s: (cap[s] - stock[s], -stock[s], s))[:40]
    left, moves = {d: max(stock[d] - 2, 0) for d in donors}, {}
    for r in receivers:
        need = max(round(cap[r] * 0.3), 5) - stock[r]
        near = sorted((km(stations[r][:2], stations[d][:2]), i, d) for i, d in enumerate(donors) if d != r)
        for far, _, d in near:
            n = min(need, left[d]) if far <= 2 else 0
            if n > 0:
                moves[r, d] = n
                need, left[d] = need - n, left[d] - n
    return moves


def test_a_station_with_its_own_rush_hour_is_not_unusual(spark):
    rows = []
    for day in range(1, 15):
        for h in range(24):
            at = dt.datetime(2026, 9, day, h)
            rows += [("n", f"s{i}", at, 10 if h == 8 else 2, 0) for i in range(20)]
            rows.append(("n", "night", at, 60 if h == 3 and day != 9 else 2, 0))
    flows = spark.createDataFrame(rows, "network_id string, station_id string, snapshot_hour_local timestamp_ntz, bikes_in long, bikes_out long")
    found = {(r.station_id, r.snapshot_hour_local.day, r.hour_of_day) for r in timeline.demand_anomalies(flows).collect()}
    assert ("night", 9, 3) in found
    assert not {f for f in found if f[0] == "night" and f[2] == 3 and f[1] != 9}
