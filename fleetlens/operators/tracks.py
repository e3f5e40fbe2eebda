"""Tell apart the devices that report under one vehicle id, by where they can have driven.

Two positions belong to one track if a vehicle can have driven from one to the
other within a few minutes. Positions are compared in groups of one id, a few
minutes and one region, each with positions just outside it, so an id that
many devices share is spread over many tasks. Tracks found in several groups
are then joined up through the positions that these have in common.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from fleetlens.operators.components import components
from fleetlens.operators.runs import EARTH_RADIUS_KM
from fleetlens.workspace import ensure_checkpoint_dir

#: Minutes and degrees that a group spans. Beyond the last latitude, a region reaches around the pole.
GROUP_MINUTES, REGION_DEGREES, LAST_LATITUDE = 10, 1.0, 80
POSITION = ["at", "lat", "lon"]


def _around(reach_km: float) -> Column:
    """The regions ``(row, col)`` of ``lat`` and ``lon``: their own and those within ``reach_km`` to the north and east.

    Of two places so close, the southern one is in the other's row and the
    western one in the other's column, so they have a region in common.
    """
    angle = 1.001 * reach_km / EARTH_RADIUS_KM  # a little more, so that rounding leaves nobody out
    rows = F.sequence(*(F.floor((F.col("lat") + north) / REGION_DEGREES) for north in (0.0, math.degrees(angle))))
    # Meridians are closest together at the poles, where only whole circles are regions.
    part = F.lit(math.sin(angle)) / F.cos(F.radians("lat"))
    wide = F.when(part < 1, F.degrees(F.asin(part))).otherwise(180.0)
    columns = F.sequence(*(F.floor((F.col("lon") + 180 + east) / REGION_DEGREES) for east in (F.lit(0.0), wide)))
    columns = F.array_distinct(F.transform(columns, lambda c: F.pmod(c, F.lit(int(360 / REGION_DEGREES)))))
    polar = lambda row: (row * REGION_DEGREES >= LAST_LATITUDE) | (row * REGION_DEGREES < -LAST_LATITUDE)
    of_row = lambda row: F.transform(F.when(polar(row), F.array(F.lit(0).cast("bigint"))).otherwise(columns), lambda c: F.struct(row.alias("row"), c.alias("col")))
    return F.flatten(F.transform(rows, of_row))


def first_reached(at: np.ndarray, lat: np.ndarray, lon: np.ndarray, gap: int, slack_km: float, speed_kmh: float) -> np.ndarray:
    """For positions in order of time, the index of the first one that each is joined with, directly or through others."""
    lat, lon = np.radians(lat), np.radians(lon)
    first, left = np.arange(len(at)), np.arange(len(at))
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            now = reached.pop()
            a, b = np.searchsorted(at, [at[now] - gap, at[now] + gap + 1])
            a, b = np.searchsorted(left, [a, b])
            near = left[a:b]
            half = np.sin((lat[near] - lat[now]) / 2) ** 2 + np.cos(lat[near]) * np.cos(lat[now]) * np.sin((lon[near] - lon[now]) / 2) ** 2
            km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))
            joined = km <= slack_km + speed_kmh * np.abs(at[near] - at[now]) / MICROS_PER_HOUR
            if joined.any():
                first[near[joined]] = start
                reached += near[joined].tolist()
                left = np.concatenate([left[:a], near[~joined], left[b:]])
    return first


def run_starts(at: np.ndarray, lat: np.ndarray, lon: np.ndarray, groups: np.ndarray, gap: int, slack_km: float, speed_kmh: float) -> np.ndarray:
    """Where runs start among positions in order of ``groups`` and time: within a run, each one is surely joined with the next.

    The way along a meridian and the equator is at least the distance. Without
    trigonometry every machine finds the same runs, so each run is the same in
    all groups that hold it.
    """
    time = np.diff(at)
    km = (np.abs(np.diff(lat)) + np.abs(np.diff(lon))) * (math.radians(1.001) * EARTH_RADIUS_KM)
    joined = (groups[1:] == groups[:-1]) & (time <= gap) & (km <= slack_km + speed_kmh * time / MICROS_PER_HOUR)
    return np.flatnonzero(np.concatenate([[True], ~joined]))


def device_tracks(readings: DataFrame, gap_minutes: int = 5, slack_km: float = 1.0, speed_kmh: float = 200.0) -> DataFrame:
    """One row per track of a vehicle id, with ``shared`` where another track of the id overlaps it in time.

    Positions are joined when at most ``gap_minutes`` apart, and no further
    than ``slack_km`` plus the way at ``speed_kmh``. Repeated positions count
    once; readings without id, time or valid position take no part, and (0, 0)
    is none.
    """
    if gap_minutes > GROUP_MINUTES:
        raise ValueError(f"gap_minutes must be at most {GROUP_MINUTES}, not {gap_minutes}")
    gap, span = gap_minutes * MICROS_PER_MINUTE, GROUP_MINUTES * MICROS_PER_MINUTE
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    valid = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    rows = readings.filter("vehicle_id is not null and timestamp is not null").filter(valid)
    rows = rows.select("vehicle_id", F.unix_micros("timestamp").alias("at"), lat.alias("lat"), lon.alias("lon")).distinct()
    slots = F.array_distinct(F.array(F.floor(F.col("at") / span), F.floor((F.col("at") + gap) / span)))
    places = rows.withColumns({"slots": slots, "regions": _around(slack_km + speed_kmh * gap_minutes / 60)})
    placed = places.select("vehicle_id", *POSITION, F.xxhash64("slots", "regions").alias("groups"), F.explode("slots").alias("slot"), "regions")
    placed = placed.select("vehicle_id", *POSITION, "groups", "slot", F.inline("regions"))

    def join_up(group: pd.DataFrame) -> pd.DataFrame:
        given = [group[c].to_numpy() for c in POSITION]
        order = np.lexsort(given[::-1])
        own = dict(zip(POSITION, (values[order] for values in given), strict=True))
        first = first_reached(*own.values(), gap, slack_km, speed_kmh)
        # Positions that are in the same groups, one after the other, go on as one row.
        groups = group["groups"].to_numpy()[order]
        by_groups = np.argsort(groups, kind="stable")
        starts = run_starts(*(own[c][by_groups] for c in POSITION), groups[by_groups], gap, slack_km, speed_kmh)
        ends = np.append(starts[1:], len(order))
        run, last = by_groups[starts], by_groups[ends - 1]
        heads = {f"first_{c}": own[c][first[run]] for c in POSITION}
        return pd.DataFrame({"vehicle_id": group["vehicle_id"].iloc[0], **{c: own[c][run] for c in POSITION}, "end": own["at"][last], "n": ends - starts, **heads})

    schema = "vehicle_id string, at bigint, lat double, lon double, end bigint, n bigint, first_at bigint, first_lat double, first_lon double"
    found = placed.groupBy("vehicle_id", "slot", "row", "col").applyInPandas(join_up, schema)
    # A run is in few groups; the parts of tracks that it belongs to there are one.
    head = F.struct("vehicle_id", *(f"first_{c}" for c in POSITION))
    once = found.groupBy("vehicle_id", *POSITION, "end", "n").agg(F.collect_set(head).alias("parts"))
    ensure_checkpoint_dir(readings.sparkSession)
    seen = once.groupBy("parts").agg(F.min(F.struct(*POSITION)).alias("start"), F.max("end").alias("end"), F.sum("n").alias("positions")).checkpoint()
    part = F.array_min("parts")
    names = components(seen.filter(F.size("parts") > 1).select(F.explode("parts").alias("a"), part.alias("b")))
    tracks = seen.withColumn("node", part).join(names, "node", "left").groupBy(F.coalesce("component", "node").alias("track"))
    tracks = tracks.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("positions").alias("positions"))

    order = Window.partitionBy("track.vehicle_id").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("start.at")
    after = F.lead("start.at").over(order) <= F.col("end")
    return tracks.select(
        "track.vehicle_id",
        F.timestamp_micros("start.at").alias("track_start"),
        F.timestamp_micros("end").alias("track_end"),
        F.col("start.lat").alias("start_latitude"),
        F.col("start.lon").alias("start_longitude"),
        "positions",
        (F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))).alias("shared"),
    )
