"""Periods of steady demand: the best way to cut a daily series into segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.prepare import dealt_by

#: What a further segment costs, in units of log-likelihood.
SEGMENT_COST = 8.0
#: Total costs that differ by less are equal.
_TIE = 1e-7


def steady_segments(daily: np.ndarray) -> list[tuple[int, int]]:
    """First and last day (exclusive) of each segment of the cheapest segmentation.

    A segment of ``d`` days and ``s`` events costs ``SEGMENT_COST - s·ln(s/d)``, the
    Poisson likelihood of a constant rate. Of equally cheap ways the one with the
    fewest segments is taken, then the one with the earliest cuts. A cut between two
    days of equal count is never best, since moving it to one side or the other
    costs less, so only days on which the count changes are tried.
    """
    cuts = np.concatenate([[0], np.nonzero(np.diff(daily))[0] + 1, [len(daily)]])
    before = np.concatenate([[0], np.cumsum(daily)])[cuts].astype(float)
    cost, pieces, after = np.zeros(len(cuts)), np.zeros(len(cuts), dtype=int), np.zeros(len(cuts), dtype=int)
    for i in range(len(cuts) - 2, -1, -1):
        events, days = before[i + 1 :] - before[i], cuts[i + 1 :] - cuts[i]
        total = SEGMENT_COST - events * np.log(np.maximum(events, 1) / days) + cost[i + 1 :]
        best = np.nonzero(total <= total.min() + _TIE)[0]
        after[i] = i + 1 + best[np.argmin(pieces[i + 1 + best])]
        cost[i], pieces[i] = total[after[i] - i - 1], pieces[after[i]] + 1
    segments, i = [], 0
    while i < len(cuts) - 1:
        segments.append((int(cuts[i]), int(cuts[after[i]])))
        i = after[i]
    return segments


def demand_periods(counts: DataFrame, key: str, first: dt.date, last: dt.date) -> DataFrame:
    """Periods of steady demand for every series with an event between two dates.

    ``counts`` holds ``pickup_date, point_count`` per ``key``, a row per date at
    most; missing dates count 0. A series is as long as the span, so each fits one
    task.
    """
    days = (last - first).days + 1
    columns = [key, "from_date", "to_date", "point_count", "daily_mean"]

    def cut(name: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        daily = np.zeros(days, dtype=np.int64)
        daily[rows["day"]] = rows["point_count"]
        found = [(a, b, int(daily[a:b].sum())) for a, b in steady_segments(daily)]
        dates = [(first + dt.timedelta(a), first + dt.timedelta(b - 1)) for a, b, _ in found]
        return pd.DataFrame([(name[0], *d, s, s / (b - a)) for d, (a, b, s) in zip(dates, found)], columns=columns)

    spanned = counts.where(F.col("pickup_date").between(F.lit(first), F.lit(last)) & (F.col("point_count") > 0))
    series = spanned.select(key, F.datediff("pickup_date", F.lit(first)).alias("day"), "point_count")
    kind = counts.schema[key].dataType.simpleString()
    return dealt_by(series, key).groupBy(key).applyInPandas(cut, f"{key} {kind}, from_date date, to_date date, point_count bigint, daily_mean double")
