"""Trends of hot-cell scores over time: Mann-Kendall tests and hot-spot patterns.

Input is a space-time cube of scores, one row per ``(x, y, t)`` bin with every
time step present. Each map cell's series is gathered into one array ordered
by ``t``; its length is the number of time steps of the cube (48 for four
years of months), fixed by the cube and not by the trip volume. The test and
the pattern rules are array expressions that run in the JVM.

Mann-Kendall: ``S = Σ_{i<j} sign(v_j − v_i)``, ``Var(S) = T(T−1)(2T+5)/18``
(no tie correction), ``Z = (S − sign(S)) / sqrt(Var(S))``, two-sided normal
p-value.

Patterns (a bin is hot when its score is at least ``z_hot``):

* ``new``: the last step is hot and no earlier one is;
* ``consecutive``: a final run of at least two hot steps, none hot before it,
  fewer than 90% of steps hot;
* ``intensifying`` / ``persistent`` / ``diminishing``: at least 90% of steps
  hot including the last, with a significantly rising, no significant, or a
  significantly falling trend of the scores;
* ``historical``: at least 90% of steps hot but not the last;
* ``sporadic``: the last step hot, some earlier steps hot and some not;
* ``none``: anything else, including cells never hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoheat.functions.stats import two_sided_normal_p


def mann_kendall_s(values: Column) -> Column:
    """``Σ_{i<j} sign(v_j − v_i)`` over an array of doubles."""
    return F.aggregate(
        F.sequence(F.lit(0), F.size(values) - 1),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc
        + F.aggregate(
            F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda j: j > i),
            F.lit(0).cast("bigint"),
            lambda a, j: a + F.signum(F.get(values, j) - F.get(values, i)).cast("bigint"),
        ),
    )


def mann_kendall_z(s: Column, t: Column) -> Column:
    var = t * (t - 1) * (t * 2 + 5) / 18.0
    return F.when(var > 0, (s - F.signum(s)) / F.sqrt(var)).otherwise(F.lit(0.0))


def hot_spot_trends(cube: DataFrame, z_hot: float = 1.96, z_trend: float = 1.96) -> DataFrame:
    """Per map cell ``x, y``: ``steps, hot_steps, last_score, trend_z, trend_p, pattern``.

    ``cube`` has ``x, y, t, score`` with one row per bin and every step present.
    """
    series = cube.groupBy("x", "y").agg(
        F.array_sort(F.collect_list(F.struct("t", F.coalesce("score", F.lit(0.0)).alias("score")))).alias("s")
    )
    v = F.transform(F.col("s"), lambda e: e["score"])
    hot = F.transform(v, lambda e: e >= z_hot)
    df = series.select("x", "y", v.alias("v"), hot.alias("hot"))
    t = F.size("v")
    hot_steps = F.size(F.filter("hot", lambda h: h))
    last_hot = F.element_at("hot", -1)
    # length of the final run of hot steps
    tail_run = F.aggregate("hot", F.lit(0), lambda acc, h: F.when(h, acc + 1).otherwise(F.lit(0)))
    df = df.select(
        "x",
        "y",
        t.alias("steps"),
        hot_steps.alias("hot_steps"),
        last_hot.alias("last_hot"),
        tail_run.alias("tail_run"),
        F.element_at("v", -1).alias("last_score"),
        mann_kendall_s(F.col("v")).alias("mk_s"),
    )
    z = mann_kendall_z(F.col("mk_s"), F.col("steps").cast("double"))
    df = df.withColumn("trend_z", z).withColumn("trend_p", two_sided_normal_p(F.col("trend_z")))
    mostly = F.col("hot_steps") >= F.col("steps") * 0.9
    pattern = (
        F.when(F.col("last_hot") & (F.col("hot_steps") == 1), "new")
        .when(
            F.col("last_hot") & (F.col("tail_run") >= 2) & (F.col("hot_steps") == F.col("tail_run")) & ~mostly,
            "consecutive",
        )
        .when(mostly & F.col("last_hot") & (F.col("trend_z") >= z_trend), "intensifying")
        .when(mostly & F.col("last_hot") & (F.col("trend_z") <= -z_trend), "diminishing")
        .when(mostly & F.col("last_hot"), "persistent")
        .when(mostly, "historical")
        .when(F.col("last_hot") & (F.col("hot_steps") > 1), "sporadic")
        .otherwise("none")
    )
    return df.select("x", "y", "steps", "hot_steps", "last_score", "trend_z", "trend_p", pattern.alias("pattern"))
