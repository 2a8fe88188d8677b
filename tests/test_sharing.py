"""Trips that could share a cab, against looking at every two trips."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cabflow.operators.sharing import shareable_trips


def _slow(trips, within, load):
    out = {}
    for i, (at, start, end, n) in enumerate(trips):
        near = any(j != i and (start, end) == (s, e) and abs((at - t).total_seconds()) <= within and n + m <= load
                   for j, (t, s, e, m) in enumerate(trips))
        count = out.setdefault((start, end), [0, 0])
        count[0] += 1
        count[1] += near
    return {route: tuple(n) for route, n in out.items()}


def test_matches_every_pair_and_edges(spark):
    rng = random.Random(9)
    noon = datetime(2019, 6, 1, 5, 50)  # Around the end of a piece of time.
    trips = [(noon + timedelta(seconds=rng.randrange(0, 40) * 60), rng.randint(1, 2), 3, rng.randint(1, 6)) for _ in range(60)]
    trips += [(noon, 7, 7, 2), (noon + timedelta(seconds=300), 7, 7, 2), (noon, 8, 8, 2), (noon + timedelta(seconds=301), 8, 8, 2),
              (noon, 9, 9, 1), (noon, 10, 9, 4), (noon, 10, 9, 1)]
    df = spark.createDataFrame(trips, "PickupTime timestamp_ntz, PickupLocationId int, DropLocationId int, PassengerCount int")
    for within, load in ((300, 4), (60, 4), (300, 3), (30_000, 6)):
        rows = shareable_trips(df, within, load).collect()
        assert {(r[0], r[1]): (r["trips"], r["shareable_trips"]) for r in rows} == _slow(trips, within, load)
