"""Stored daily summaries that answer questions about any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: about 1 % error in distinct counts (2^13 registers), and 0.4 % in the rank of a median.
REGISTERS_LOG2, RANK_ITEMS = 13, 800


def daily_summaries(pickups: DataFrame) -> DataFrame:
    """One row per pickup date: sketches of its positions and of its fares.

    ``pickups`` holds ``pickup_ts, lon, lat, fare``. Sketches are of fixed size and
    merge, so a new day is a new row and no trip is read again.
    """
    position = F.xxhash64(F.col("lon") + 0.0, F.col("lat") + 0.0)  # -0.0 and 0.0 are one position
    return pickups.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.hll_sketch_agg(position, REGISTERS_LOG2).alias("positions"),
        F.kll_sketch_agg_double(F.when(~F.isnan("fare"), F.col("fare")), RANK_ITEMS).alias("fares"),
    )


def month_ranges(summaries: DataFrame, first_year: int, years: int) -> DataFrame:
    """Distinct positions and median fare of every range of whole months in a span of years.

    Only the summaries are read. They are merged per month first; each month then
    joins the ranges that contain it. Ranges without pickups have 0 and null.
    """
    last = 12 * years - 1
    month = (F.year("pickup_date") - first_year) * 12 + F.month("pickup_date") - 1
    merged = [F.hll_union_agg("positions").alias("positions"), F.kll_merge_agg_double("fares", RANK_ITEMS).alias("fares")]
    months = summaries.groupBy(month.alias("month")).agg(*merged).where(F.col("month").between(0, last))
    starts = months.withColumn("first", F.explode(F.sequence(F.lit(0), "month")))
    within = starts.withColumn("last", F.explode(F.sequence("month", F.lit(last))))
    answers = within.groupBy("first", "last").agg(*merged)
    ranges = summaries.sparkSession.range(last + 1).select(F.col("id").cast("int").alias("first"))
    ranges = ranges.withColumn("last", F.explode(F.sequence("first", F.lit(last))))

    def period(number: str) -> F.Column:
        return F.format_string("%04d-%02d", (F.lit(first_year) + F.floor(F.col(number) / 12)).cast("int"), F.col(number) % 12 + 1)

    median = F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(0.5)))
    return ranges.join(answers, ["first", "last"], "left").select(
        period("first").alias("from_period"),
        period("last").alias("to_period"),
        F.coalesce(F.hll_sketch_estimate("positions"), F.lit(0)).cast("bigint").alias("distinct_points"),
        median.alias("median_fare"),
    )
