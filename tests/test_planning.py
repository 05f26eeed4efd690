"""Building a plan starts no Spark job."""

from __future__ import annotations

import os

import pytest

from geoheat.plans import cell_jobs, trip_jobs


@pytest.mark.parametrize("job", [cell_jobs.cell_counts_job, trip_jobs.late_trips_job])
def test_building_a_plan_runs_nothing(spark, tables_root, job):
    spark.sparkContext.setJobGroup(f"planning-{job.__name__}", "")
    job(spark, os.path.join(tables_root, "sf0.001"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(f"planning-{job.__name__}")
