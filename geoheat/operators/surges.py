"""Local surges: the block of cells and days that holds far more events than expected.

Kulldorff's scan statistic for space and time without population data: a box's
expected count follows from how many events its place has on all days, and its
days have everywhere. A data set is a grid of counts, so its size is bounded by the
grid, whatever the number of events; each is searched in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from geoheat.grid import CITY_GRID, Grid
from geoheat.operators.prepare import dealt_by

#: Scores this close, relative to the best, are compared again number by number.
_CLOSE = 1e-9
_BOX = "x_from bigint, x_to bigint, y_from bigint, y_to bigint, z_from bigint, z_to bigint, point_count bigint, expected double, score double"


def _summed(counts: np.ndarray) -> np.ndarray:
    """Sums of all entries before each corner, along every axis."""
    out = np.pad(counts, [(1, 0)] * counts.ndim)
    for axis in range(counts.ndim):
        out = out.cumsum(axis=axis)
    return out


def _windows(sums: np.ndarray, size: int, axis: int) -> np.ndarray:
    """Sums over every run of ``size`` entries along an axis of corner sums."""
    ends = np.moveaxis(sums, axis, 0)
    return np.moveaxis(ends[size:] - ends[:-size], 0, axis)


def strongest_box(counts: np.ndarray, widest: tuple[int, int, int]) -> tuple | None:
    """Corners, count, expected count and score of the highest-scoring box of an x × y × z array.

    Boxes span at most ``widest`` entries per axis. Of equal boxes the one with the
    fewest cells wins, then the smallest z, x and y. ``None`` if no box holds more
    than expected.
    """
    counts = counts.astype(float)
    total = counts.sum()
    if not total:
        return None
    boxes, places, days = _summed(counts), _summed(counts.sum(axis=2)), _summed(counts.sum(axis=(0, 1)))
    best, found = 0.0, []
    for depth in range(1, min(widest[2], counts.shape[2]) + 1):
        deep, on_days = _windows(boxes, depth, 2), _windows(days, depth, 0)
        day_logs = np.log(np.maximum(on_days, 1)) - np.log(total)
        for width in range(1, min(widest[0], counts.shape[0]) + 1):
            wide, strip = _windows(deep, width, 0), _windows(places, width, 0)
            for height in range(1, min(widest[1], counts.shape[1]) + 1):
                held, here = _windows(wide, height, 1), _windows(strip, height, 1)
                # c·ln(c/e) is never below the score, and its logarithms are cheap to put together.
                most = held * (np.log(np.maximum(held, 1)) - np.log(np.maximum(here, 1))[:, :, None] - day_logs)
                x, y, z = np.unravel_index(np.flatnonzero(most >= best * (1 - _CLOSE)), held.shape)
                c, e = held[x, y, z], here[x, y] * on_days[z] / total
                more = c > e
                x, y, z, c, e = x[more], y[more], z[more], c[more], e[more]
                if not len(c):
                    continue
                score = c * np.log(c / e) + (total - c) * np.log((total - c) / (total - e))
                best = max(best, float(score.max()))
                near = np.nonzero(score >= best * (1 - _CLOSE))[0]
                found += [(score[i], width, height, depth, int(x[i]), int(y[i]), int(z[i]), c[i], e[i]) for i in near]

    def rank(box: tuple) -> tuple:
        _, width, height, depth, x, y, z, c, e = box
        score = c * math.log(c / e) + (total - c) * math.log((total - c) / (total - e))
        return -score, width * height * depth, z, x, y, z + depth, x + width, y + height

    found = [box for box in found if box[0] >= best * (1 - _CLOSE)]
    if not found:
        return None
    _, width, height, depth, x, y, z, c, e = first = min(found, key=rank)
    return x, x + width - 1, y, y + height - 1, z, z + depth - 1, int(c), float(e), -rank(first)[0]


def strongest_surges(counts: DataFrame, key: str, grid: Grid = CITY_GRID, widest: tuple[int, int, int] = (10, 10, 7)) -> DataFrame:
    """The strongest surge of every data set.

    ``counts`` holds ``x, y, z, point_count`` for the occupied cells of ``grid``,
    once per data set ``key``. Data sets in which no box stands out have no row.
    """
    start = np.array([grid.min_x, grid.min_y, grid.min_z])
    shape = (grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1, grid.max_z - grid.min_z + 1)
    columns = [key, *(c.split()[0] for c in _BOX.split(", "))]

    def search(name: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cube = np.zeros(shape, dtype=np.int64)
        cube[tuple((rows[["x", "y", "z"]].to_numpy() - start).T)] = rows["point_count"]
        box = strongest_box(cube, widest)
        if box is None:
            return pd.DataFrame(columns=columns)
        corners = [int(v + start[i // 2]) for i, v in enumerate(box[:6])]
        return pd.DataFrame([(name[0], *corners, *box[6:])], columns=columns)

    kind = counts.schema[key].dataType.simpleString()
    return dealt_by(counts.select(key, "x", "y", "z", "point_count"), key).groupBy(key).applyInPandas(search, f"{key} {kind}, {_BOX}")
