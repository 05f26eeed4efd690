"""Turn raw trip and zone text into typed columns.

All three operators add columns to whatever DataFrame they are given and keep
every row; callers filter on the NULLs. With ``strict=True`` an invalid value
fails the job instead (through ``raise_error``, still a JVM expression).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.parsing import (
    NUMBER_PATTERN,
    TIME_PATTERN,
    bind,
    parse_point,
    parse_rectangle,
    parse_time,
)


def _strict(value: Column, raw: Column, what: str) -> Column:
    """``value``, or a runtime error naming the raw text when it is NULL."""
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(raw, F.lit("NULL")))
    return bind(value, lambda v: F.when(v.isNull(), F.raise_error(message)).otherwise(v))


def keep_parsed(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Rows whose parsed values are all non-NULL, with those values added.

    Each parse runs once per row. Rows pass through ``inline`` of a zero- or
    one-element array, so filters written later on the parsed columns stay
    above it, instead of being pushed below the projection and re-running the
    parse inside every predicate.
    """
    row = F.struct(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in parsed.items()])

    def complete(r: Column) -> Column:
        return reduce(lambda a, b: a & b, [r[k].isNotNull() for k in parsed])

    return df.select(F.inline(F.filter(F.array(row), complete)))


def add_parsed(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Add parsed columns, each evaluated once per row, keeping every row.

    Like :func:`keep_parsed`, the rows pass through ``inline`` of a one-element
    array, so later filters on the new columns do not re-run the parse.
    """
    row = F.struct(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in parsed.items()])
    return df.select(F.inline(F.array(row)))


def extract_points(
    df: DataFrame,
    point_col: str = "pickup_point",
    lon: str = "lon",
    lat: str = "lat",
    strict: bool = False,
) -> DataFrame:
    """Add numeric ``lon`` and ``lat`` parsed from ``(lon,lat)`` text.

    Parentheses are optional, blanks around values are allowed and values after
    the second are ignored. Both columns are NULL when the point is invalid.
    """
    p = parse_point(F.col(point_col))
    if strict:
        p = _strict(p, F.col(point_col), "point")
    tmp = f"__{lon}_{lat}"
    return df.withColumn(tmp, p).withColumns(
        {lon: F.col(f"{tmp}.lon"), lat: F.col(f"{tmp}.lat")}
    ).drop(tmp)


def normalize_zones(df: DataFrame, rect_col: str = "rectangle", strict: bool = False) -> DataFrame:
    """Add ``min_lon, min_lat, max_lon, max_lat`` from ``x1,y1,x2,y2`` text.

    Corners may be given in either order. All four are NULL for an invalid line.
    """
    box = parse_rectangle(F.col(rect_col))
    if strict:
        box = _strict(box, F.col(rect_col), "rectangle")
    return df.withColumn("__box", box).withColumns(
        {k: F.col(f"__box.{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}
    ).drop("__box")


def pickup_calendar(
    df: DataFrame,
    time_col: str = "pickup_time",
    ts: str = "pickup_ts",
    strict: bool = False,
) -> DataFrame:
    """Add the parsed wall-clock timestamp, its day of month and day of year."""
    t = parse_time(F.col(time_col))
    if strict:
        t = _strict(t, F.col(time_col), "time")
    return df.withColumn(ts, t).withColumns(
        {"day_of_month": F.dayofmonth(ts), "day_of_year": F.dayofyear(ts)}
    )


def staged_parse(df: DataFrame, point_col: str | None = None, time_col: str | None = None) -> DataFrame:
    """Add ``lon, lat`` (from ``point_col``) and/or ``pickup_ts`` (from ``time_col``).

    The same rules as :func:`parse_point` and :func:`parse_time`, written as a
    chain of projections in which every intermediate value is referenced
    twice, so the optimizer keeps the steps apart and each runs once per row,
    all inside compiled code. Values are NULL when invalid; every row stays.
    """
    names = [c for c in df.columns if c not in ("lon", "lat", "pickup_ts")]
    a, b, t = F.col("__a"), F.col("__b"), F.col("__t")
    first, second, third, last = [], [], [], []
    if point_col is not None:
        first.append(F.split(F.translate(F.col(point_col), "()", ""), ",").alias("__p"))
        second += [F.trim(F.get("__p", 0)).alias("__a"), F.trim(F.get("__p", 1)).alias("__b")]
        third += [
            F.when(a.rlike(NUMBER_PATTERN), a.try_cast("double")).alias("__a"),
            F.when(b.rlike(NUMBER_PATTERN), b.try_cast("double")).alias("__b"),
        ]
        last += [F.when(F.abs(a) < F.lit(float("inf")), a).alias("lon"), F.when(F.abs(b) < F.lit(float("inf")), b).alias("lat")]
    if time_col is not None:
        first.append(F.trim(F.col(time_col)).alias("__t"))
        second.append(t)
        third.append(F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz")).alias("pickup_ts"))
        last.append(F.col("pickup_ts"))
    for step in (first, second, third, last):
        df = df.select(*names, *step)
    return df


def _keep_complete(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows whose ``required`` columns are all non-NULL.

    The rows pass through ``inline`` of a one-element array first, so the
    filter, and any later filter on the parsed columns, stays above the parse
    instead of being pushed below it and re-running it inside the predicate.
    """
    barrier = df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return barrier.where(reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in required]))


def valid_points(trips: DataFrame, point_col: str = "pickup_point", strict: bool = False) -> DataFrame:
    """Rows with a valid point, with ``lon, lat`` added (invalid rows drop, or fail when strict)."""
    if not strict:
        return _keep_complete(staged_parse(trips, point_col=point_col), ["lon", "lat"])
    p = _strict(parse_point(F.col(point_col)), F.col(point_col), "point")
    df = keep_parsed(trips, {"__pt": p})
    return df.withColumns({"lon": F.col("__pt.lon"), "lat": F.col("__pt.lat")}).drop("__pt")


def valid_pickups(
    trips: DataFrame,
    point_col: str = "pickup_point",
    time_col: str = "pickup_time",
    strict: bool = False,
) -> DataFrame:
    """Rows with a valid point and time, with ``lon, lat, pickup_ts`` added.

    Invalid rows drop; with ``strict=True`` the first invalid value fails the job.
    """
    if not strict:
        parsed = staged_parse(trips, point_col=point_col, time_col=time_col)
        parsed = parsed.select(*[c for c in parsed.columns if c not in ("lon", "lat")], "lon", "lat")
        return _keep_complete(parsed, ["lon", "lat", "pickup_ts"])
    p, t = parse_point(F.col(point_col)), parse_time(F.col(time_col))
    p, t = _strict(p, F.col(point_col), "point"), _strict(t, F.col(time_col), "time")
    df = keep_parsed(trips, {"__pt": p, "pickup_ts": t})
    return df.withColumns({"lon": F.col("__pt.lon"), "lat": F.col("__pt.lat")}).drop("__pt")


def valid_zones(zone_lines: DataFrame, rect_col: str = "rectangle", strict: bool = False) -> DataFrame:
    """Zone lines with a valid rectangle, with the normalised box added."""
    box = parse_rectangle(F.col(rect_col))
    if strict:
        box = _strict(box, F.col(rect_col), "rectangle")
    df = keep_parsed(zone_lines, {"__box": box})
    return df.withColumns({k: F.col(f"__box.{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}).drop("__box")


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """Rows of a key together, over several partitions per core.

    For steps that compute long on few rows: adaptive execution judges partitions by
    their bytes and would put all such rows in one task.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, key)
