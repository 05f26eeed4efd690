"""The validity and binning rules written as plain SQL, for DuckDB.

The jobs' SQL statements (``*_SQL`` constants beside each job) are built from
these fragments. They state what a job returns without the Spark plan: plain
joins with range conditions, plain aggregates, no tiles and no scatter. Tests
run them in DuckDB over the same Parquet tables, registered as views under the
table names, and compare.
"""

from __future__ import annotations

from geoheat.functions.parsing import NUMBER_PATTERN, TIME_PATTERN
from geoheat.grid import CITY_GRID

G = CITY_GRID


def number(expr: str) -> str:
    t = f"trim({expr})"
    re = NUMBER_PATTERN.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({t}, '{re}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def point_parts(col: str) -> str:
    return f"string_split(replace(replace({col}, '(', ''), ')', ''), ',')"


def lon_of(col: str) -> str:
    return number(f"list_extract({point_parts(col)}, 1)")


def lat_of(col: str) -> str:
    return number(f"list_extract({point_parts(col)}, 2)")


def time_of(col: str) -> str:
    t = f"trim({col})"
    re = TIME_PATTERN.strip("^$")
    return f"(CASE WHEN regexp_full_match({t}, '{re}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def rect_value(col: str, i: int) -> str:
    return number(f"list_extract(string_split({col}, ','), {i})")


# Trips rows with parsed pickup point and time (NULL when invalid).
PARSED_TRIPS = f"""
parsed AS (
  SELECT *, {lon_of('pickup_point')} AS lon, {lat_of('pickup_point')} AS lat,
         {time_of('pickup_time')} AS pickup_ts
  FROM trips
)"""

# Valid pickups binned into the standard grid and clipped to it.
CLIPPED = f"""
{PARSED_TRIPS},
binned AS (
  SELECT trip_id, CAST(floor(lon / {G.cell_deg}::DOUBLE) AS BIGINT) AS x,
         CAST(floor(lat / {G.cell_deg}::DOUBLE) AS BIGINT) AS y,
         CAST(day(pickup_ts) AS BIGINT) AS z
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL AND pickup_ts IS NOT NULL
),
clipped AS (
  SELECT * FROM binned
  WHERE x BETWEEN {G.min_x} AND {G.max_x} AND y BETWEEN {G.min_y} AND {G.max_y}
    AND z BETWEEN {G.min_z} AND {G.max_z}
),
counts AS (SELECT x, y, z, count(*)::BIGINT AS point_count FROM clipped GROUP BY x, y, z)"""

# Global moments over all grid cells, empty ones included.
MOMENTS = f"""
moments AS (
  SELECT {G.n}::BIGINT AS n, coalesce(sum(point_count), 0)::BIGINT AS total,
         coalesce(sum(point_count * point_count), 0)::BIGINT AS sum_sq
  FROM counts
),
stats AS (
  SELECT n, total, sum_sq, total / n AS mean,
         sqrt(greatest(sum_sq / n - (total / n) * (total / n), 0.0)) AS sd
  FROM moments
)"""

# Block sums by a plain band self-join of occupied cells.
BLOCKS = """
blocks AS (
  SELECT a.x, a.y, a.z, a.point_count, sum(b.point_count)::BIGINT AS block_sum
  FROM counts a JOIN counts b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
   AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY a.x, a.y, a.z, a.point_count
)"""


def weight_sql(variant: str = "standard") -> str:
    if variant == "legacy":
        return (
            f"CAST(CASE WHEN x = {G.min_x} AND z = {G.max_z} THEN 11 "
            f"WHEN x = {G.min_x} OR z = {G.max_z} THEN 17 ELSE 26 END AS INTEGER)"
        )
    def span(v: str, lo: int, hi: int) -> str:
        return f"(least({v} + 1, {hi}) - greatest({v} - 1, {lo}) + 1)"

    return (
        f"CAST({span('x', G.min_x, G.max_x)} * {span('y', G.min_y, G.max_y)} "
        f"* {span('z', G.min_z, G.max_z)} AS INTEGER)"
    )


def score_sql(variant: str = "standard") -> str:
    if variant == "legacy":
        den = "sd * sqrt(n * weight - (weight * weight) / (n - 1))"
    else:
        den = "sd * sqrt((n * weight - weight * weight) / (n - 1))"
    return f"CASE WHEN {den} <> 0 THEN (block_sum - mean * weight) / ({den}) END"


def scores(variant: str = "standard") -> str:
    return f"""
{CLIPPED},
{MOMENTS},
{BLOCKS},
weighted AS (SELECT *, {weight_sql(variant)} AS weight FROM blocks),
scores AS (
  SELECT x, y, z, point_count, block_sum, weight, {score_sql(variant)} AS score
  FROM weighted, stats
)"""


# Valid zone lines with their normalised box.
ZONES = f"""
zparsed AS (
  SELECT line_no, rectangle, {rect_value('rectangle', 1)} AS x1, {rect_value('rectangle', 2)} AS y1,
         {rect_value('rectangle', 3)} AS x2, {rect_value('rectangle', 4)} AS y2
  FROM zone_rects
),
zones AS (
  SELECT line_no, rectangle, least(x1, x2) AS min_lon, least(y1, y2) AS min_lat,
         greatest(x1, x2) AS max_lon, greatest(y1, y2) AS max_lat
  FROM zparsed
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
)"""

# Every (valid zone line, valid point row) match, by a plain range join.
MATCHES = f"""
{PARSED_TRIPS},
{ZONES},
matches AS (
  SELECT z.line_no, z.rectangle, p.trip_id, p.lon, p.lat, p.pickup_ts
  FROM parsed p JOIN zones z
    ON p.lon BETWEEN z.min_lon AND z.max_lon AND p.lat BETWEEN z.min_lat AND z.max_lat
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL
)"""
