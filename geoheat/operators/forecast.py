"""Next-day demand per map cell from past daily counts.

The forecast is a level times a weekday factor, both plain aggregates over
the daily count table, so a missing day simply contributes zero and no
calendar of cells × days has to be built:

* level: exponentially weighted mean of the last ``horizon`` days,
  ``Σ_a α(1−α)^a · c(last − a) / (1 − (1−α)^horizon)``;
* weekday factor: ``(mean count on the forecast weekday + prior) /
  (mean count over all days + prior)`` over the whole history, where the
  prior shrinks the factor of sparse cells towards 1.

The last history date and the first one are scalar subqueries over the
table, so the whole forecast is one aggregation shuffled on the map cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_next_day(
    daily: DataFrame,
    as_of: dt.date | None = None,
    alpha: float = 0.3,
    horizon: int = 28,
    prior: float = 1.0,
) -> DataFrame:
    """``x, y, forecast_date, forecast, level, weekday_factor`` per map cell.

    ``daily`` has ``pickup_date, x, y, point_count``. Only days up to
    ``as_of`` are used (default: the last day in the table), and the forecast
    is for the day after it.
    """
    if as_of is None:
        last = daily.agg(F.max("pickup_date")).scalar()
    else:
        last = F.lit(as_of).cast("date")
    history = daily.where(F.col("pickup_date") <= last)
    first = daily.agg(F.min("pickup_date")).scalar()
    target = F.date_add(last, 1)
    days_total = F.datediff(last, first) + 1
    delta = F.pmod(F.dayofweek(target) - F.dayofweek(first), F.lit(7))
    same_weekday_days = F.when(delta >= days_total, 0).otherwise(F.floor((days_total - 1 - delta) / 7) + 1)
    age = F.datediff(last, F.col("pickup_date"))
    weight = F.when(age < horizon, F.lit(alpha) * F.pow(F.lit(1.0 - alpha), age)).otherwise(0.0)
    norm = 1.0 - (1.0 - alpha) ** horizon
    c = F.col("point_count").cast("double")
    agg = history.groupBy("x", "y").agg(
        (F.sum(c * weight) / norm).alias("level"),
        F.sum(F.when(F.dayofweek("pickup_date") == F.dayofweek(target), c).otherwise(0.0)).alias("weekday_total"),
        F.sum(c).alias("total"),
    )
    factor = (F.try_divide(F.col("weekday_total"), same_weekday_days) + prior) / (
        F.col("total") / days_total + prior
    )
    return agg.select(
        "x",
        "y",
        target.alias("forecast_date"),
        (F.col("level") * F.coalesce(factor, F.lit(1.0))).alias("forecast"),
        "level",
        F.coalesce(factor, F.lit(1.0)).alias("weekday_factor"),
    )
