"""Write both analyses' results under one output prefix and read them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoheat.plans import cell_jobs, zone_jobs
from geoheat.sources import store
from geoheat.sources.text import read_lines_in_order, write_results


def write_and_read_back(spark: SparkSession, results: list[DataFrame], prefix: str) -> DataFrame:
    """Write result *i* to ``<prefix><i>`` as CSV, then return every written line.

    Columns: ``output_index, line_no, line``, lines numbered in file order.
    """
    paths = write_results(results, prefix)
    parts = [
        read_lines_in_order(spark, p).select(F.lit(i).cast("int").alias("output_index"), "line_no", "line")
        for i, p in enumerate(paths)
    ]
    return reduce(DataFrame.unionByName, parts)


def write_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone result as output 0 and hot-cell result as output 1, under a fresh prefix."""
    prefix = store.new_run_dir(spark, "results") + "/out"
    zones = zone_jobs.hot_zones_job(spark, tables_dir)
    cells = cell_jobs.hot_cells_job(spark, tables_dir)
    return write_and_read_back(spark, [zones, cells], prefix)
