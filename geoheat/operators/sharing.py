"""Which two trips could share a taxi: a similarity join over both ends and the time of trips.

Trips meet in blocks of pickup place, drop-off place and time. A trip looks for its
partner in its own block, to which the trips just outside are copied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.cells import cell_index, clip_cells
from geoheat.operators.prepare import staged_parse, valid_points

_ENDS = ("from_lon", "from_lat", "to_lon", "to_lat")
#: Width of a block in multiples of the reach, and the most pairs of trips compared at once.
_BLOCK, _COMPARED = 12, 1 << 20


def placed_trips(trips: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """``trip_id, at`` and both ends of the trips that start at a valid time and start and end on the map, one row per trip."""
    rows = trips.select("trip_id", "pickup_point", "dropoff_point", "pickup_time").where("trip_id IS NOT NULL")
    for end, name in (("pickup", "from"), ("dropoff", "to")):
        points = valid_points(rows, f"{end}_point")
        points = clip_cells(points.withColumns({a: cell_index(F.col(c), grid.cell_deg) for a, c in (("x", "lon"), ("y", "lat"))}), grid, with_z=False)
        rows = points.withColumnsRenamed({"lon": f"{name}_lon", "lat": f"{name}_lat"}).drop("x", "y")
    timed = staged_parse(rows, time_col="pickup_time").where("pickup_ts IS NOT NULL")
    return timed.select("trip_id", F.col("pickup_ts").alias("at"), *_ENDS).dropDuplicates(["trip_id"])


def _best_partners(trips: pa.Table, apart: float, wait: int) -> pa.Table:
    """The best partner of every trip that is at ``home`` in this group; ``wait`` is in microseconds."""
    trips = trips.sort_by("at")
    ids, at, home = (trips[c].to_numpy() for c in ("trip_id", "at", "home"))
    ends = [trips[c].to_numpy() for c in _ENDS]
    first, last = np.searchsorted(at, at - wait, "left"), np.searchsorted(at, at + wait, "right")
    looking, found, start = np.flatnonzero(home), [], 0
    while start < len(looking):
        # As many trips at once as keep the comparison small.
        width = last[looking[start]] - first[looking[start]]
        rows = looking[start : start + max(1, min(256, _COMPARED // width))]
        start += len(rows)
        best, partner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        for low in range(first[rows[0]], last[rows[-1]], _COMPARED // 256):
            span = slice(low, min(low + _COMPARED // 256, last[rows[-1]]))
            lon, lat, to_lon, to_lat = (e[rows, None] - e[None, span] for e in ends)
            fits = (np.abs(at[rows, None] - at[None, span]) <= wait) & (ids[rows, None] != ids[None, span])
            for way in (lon, lat, to_lon, to_lat):
                fits &= np.abs(way) <= apart
            distance = np.where(fits, np.sqrt(lon * lon + lat * lat) + np.sqrt(to_lon * to_lon + to_lat * to_lat), np.inf)
            nearest = distance.min(axis=1)
            smallest = np.where(distance == nearest[:, None], ids[None, span], np.iinfo(np.int64).max).min(axis=1)
            better = (nearest < best) | ((nearest == best) & (smallest < partner))
            best, partner = np.where(better, nearest, best), np.where(better, smallest, partner)
        some = np.isfinite(best)
        found.append((ids[rows][some], partner[some], best[some]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in ("i8", "i8", "f8")]
    return pa.table(dict(zip(("trip_id", "partner_id", "distance"), columns)))


def sharing_partners(placed: DataFrame, apart: float = 0.02, minutes: int = 15) -> DataFrame:
    """``trip_id, partner_id, distance``: the trip that each trip can best share a taxi with.

    ``placed`` holds ``trip_id, at`` and the ends ``from_lon, from_lat, to_lon,
    to_lat``, a row per trip. Partners start at most ``minutes`` apart, and neither
    their starts nor their ends differ by more than ``apart`` degrees in longitude or
    latitude. The distance is that between the starts plus that between the ends; ties
    go to the smallest trip. Trips that can share with no other have no row.
    """
    wait = minutes * 60_000_000
    at = F.unix_micros(F.col("at").cast("timestamp"))
    # Blocks are much wider than the reach, so most trips are in one or two of them.
    rows = placed.select("trip_id", at.alias("at"), *_ENDS)
    sides = {"at": (8 * wait, wait)} | {c: (_BLOCK * apart, apart * (1 + 1e-6)) for c in _ENDS}
    home = F.lit(True)
    for c, (side, margin) in sides.items():
        low, high = (F.floor((F.col(c) + m) / side) for m in (-margin, margin))
        rows = rows.withColumn(f"block_{c}", F.explode(F.sequence(low, high)))
        home = home & (F.col(f"block_{c}") == F.floor(F.col(c) / side))
    groups = rows.withColumn("home", home).groupBy(*[f"block_{c}" for c in sides])
    return groups.applyInArrow(lambda trips: _best_partners(trips, apart, wait), "trip_id bigint, partner_id bigint, distance double")
