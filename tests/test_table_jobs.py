"""Every table job against its SQL statement, run in DuckDB over the same tables.

The SQL states each result with plain joins (range conditions written as
``BETWEEN``), plain aggregates and window functions; the Spark jobs compute
the same rows through tiles, scatter aggregation and scalar subqueries.
"""

from __future__ import annotations

import os

import pytest

from geoheat.plans import cell_jobs as CJ
from geoheat.plans import checked_jobs as KJ
from geoheat.plans import demand_jobs as DJ
from geoheat.plans import fleet_jobs as FJ
from geoheat.plans import ingest as IJ
from geoheat.plans import trip_jobs as TJ
from geoheat.plans import zone_jobs as ZJ
from helpers import assert_same_rows, duck_rows, spark_rows

# (job, SQL statement, whether the row order is part of the result)
CASES = {
    "points_in_zones": (ZJ.points_in_zones_job, ZJ.POINTS_IN_ZONES_SQL, False),
    "zone_counts": (ZJ.zone_counts_job, ZJ.ZONE_COUNTS_SQL, False),
    "hot_zones": (ZJ.hot_zones_job, ZJ.HOT_ZONES_SQL, True),
    "hot_zones_with_empty": (ZJ.hot_zones_with_empty_job, ZJ.HOT_ZONES_WITH_EMPTY_SQL, True),
    "sort_zones": (ZJ.sort_zones_job, ZJ.SORT_ZONES_SQL, True),
    "normalize_zones": (ZJ.normalize_zones_job, ZJ.NORMALIZE_ZONES_SQL, False),
    "top_zones": (ZJ.top_zones_job, ZJ.TOP_ZONES_SQL, True),
    "zone_density": (ZJ.zone_density_job, ZJ.ZONE_DENSITY_SQL, False),
    "duplicate_zones": (ZJ.duplicate_zones_job, ZJ.DUPLICATE_ZONES_SQL, False),
    "zone_overlaps": (ZJ.zone_overlaps_job, ZJ.ZONE_OVERLAPS_SQL, False),
    "uncovered_pickups": (ZJ.uncovered_pickups_job, ZJ.UNCOVERED_PICKUPS_SQL, False),
    "hot_zones_by_month": (ZJ.hot_zones_by_month_job, ZJ.HOT_ZONES_BY_MONTH_SQL, False),
    "zone_daily_counts": (ZJ.zone_daily_counts_job, ZJ.ZONE_DAILY_COUNTS_SQL, False),
    "zone_counts_by_hour": (ZJ.zone_counts_by_hour_job, ZJ.ZONE_COUNTS_BY_HOUR_SQL, False),
    "extract_points": (CJ.extract_points_job, CJ.EXTRACT_POINTS_SQL, False),
    "pickup_calendar": (CJ.pickup_calendar_job, CJ.PICKUP_CALENDAR_SQL, False),
    "assign_cells": (CJ.assign_cells_job, CJ.ASSIGN_CELLS_SQL, False),
    "clip_cells": (CJ.clip_cells_job, CJ.CLIP_CELLS_SQL, False),
    "cell_counts": (CJ.cell_counts_job, CJ.CELL_COUNTS_SQL, False),
    "sort_cells": (CJ.sort_cells_job, CJ.SORT_CELLS_SQL, True),
    "daily_cell_counts": (CJ.daily_cell_counts_job, CJ.DAILY_CELL_COUNTS_SQL, False),
    "neighbour_pairs": (CJ.neighbour_pairs_job, CJ.NEIGHBOUR_PAIRS_SQL, False),
    "grid_moments": (CJ.grid_moments_job, CJ.GRID_MOMENTS_SQL, False),
    "neighbourhood_sums": (CJ.neighbourhood_sums_job, CJ.NEIGHBOURHOOD_SUMS_SQL, False),
    "neighbour_weights": (CJ.neighbour_weights_job, CJ.NEIGHBOUR_WEIGHTS_SQL, False),
    "neighbour_weights_legacy": (CJ.neighbour_weights_legacy_job, CJ.NEIGHBOUR_WEIGHTS_LEGACY_SQL, False),
    "gi_star_scores": (CJ.gi_star_scores_job, CJ.GI_STAR_SCORES_SQL, False),
    "gi_star_scores_legacy": (CJ.gi_star_scores_legacy_job, CJ.GI_STAR_SCORES_LEGACY_SQL, False),
    "top_cells": (CJ.top_cells_job, CJ.TOP_CELLS_SQL, True),
    "hot_cells": (CJ.hot_cells_job, CJ.HOT_CELLS_SQL, True),
    "hot_cells_with_score": (CJ.hot_cells_with_score_job, CJ.HOT_CELLS_WITH_SCORE_SQL, True),
    "hot_cells_legacy": (CJ.hot_cells_legacy_job, CJ.HOT_CELLS_LEGACY_SQL, True),
    "cold_cells": (CJ.cold_cells_job, CJ.COLD_CELLS_SQL, True),
    "dropoff_hot_cells": (CJ.dropoff_hot_cells_job, CJ.DROPOFF_HOT_CELLS_SQL, True),
    "hot_cells_strict": (KJ.hot_cells_strict_job, KJ.HOT_CELLS_STRICT_SQL, False),
    "replace_checked_files": (KJ.replace_checked_files_job, KJ.REPLACE_CHECKED_FILES_SQL, False),
    "ingest_trip_files": (IJ.ingest_trip_files_job, IJ.INGEST_TRIP_FILES_SQL, False),
    "nearest_zones": (FJ.nearest_zones_job, FJ.NEAREST_ZONES_SQL, False),
    "next_pickup_after_dropoff": (FJ.next_pickup_after_dropoff_job, FJ.NEXT_PICKUP_AFTER_DROPOFF_SQL, False),
    "peak_running_trips": (FJ.peak_running_trips_job, FJ.PEAK_RUNNING_TRIPS_SQL, False),
    "adaptive_cells": (FJ.adaptive_cells_job, FJ.ADAPTIVE_CELLS_SQL, False),
    "compare_zone_plans": (DJ.compare_zone_plans_job, DJ.COMPARE_ZONE_PLANS_SQL, False),
    "clustering_by_distance": (DJ.clustering_by_distance_job, DJ.CLUSTERING_BY_DISTANCE_SQL, False),
    "trip_flows": (TJ.trip_flows_job, TJ.TRIP_FLOWS_SQL, False),
    "deduplicate_trips": (TJ.deduplicate_trips_job, TJ.DEDUPLICATE_TRIPS_SQL, False),
    "late_trips": (TJ.late_trips_job, TJ.LATE_TRIPS_SQL, False),
    "trip_validation_report": (TJ.trip_validation_report_job, TJ.TRIP_VALIDATION_REPORT_SQL, False),
    "quarantine_trip_lines": (TJ.quarantine_trip_lines_job, TJ.QUARANTINE_TRIP_LINES_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_root, scale, name):
    job, sql, ordered = CASES[name]
    tables_dir = os.path.join(tables_root, scale)
    got_cols, got = spark_rows(job(spark, tables_dir))
    want_cols, want = duck_rows(tables_dir, sql)
    assert got_cols == want_cols
    assert_same_rows(got, want, ordered=ordered)
