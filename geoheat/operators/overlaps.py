"""Connected groups of overlapping zones, in many zone plans at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoheat.operators.components import connected_components
from geoheat.operators.rangejoin import BOX, TileSpec, zone_overlaps
from geoheat.sources.store import stage


def overlap_groups(zones: DataFrame, plan: str = "plan_id", label: str = "rectangle", spec: TileSpec = TileSpec()) -> DataFrame:
    """The group of every zone that overlaps or touches another zone of its plan.

    ``zones`` holds plans, texts and their corners. Two members of a group need not
    meet each other. Returns ``plan_id, rectangle, group_rectangle, group_size``, the
    group being named by its smallest text; repeated lines change nothing.
    """
    # A zone is named by its plan and text, so that names sort by text within a plan.
    named = zones.select(plan, F.struct(plan, label).alias("zone"), *BOX).distinct()
    pairs = zone_overlaps(named, spec, key="zone", within=plan)
    groups = stage(connected_components(pairs.select(F.col("zone_a").alias("a"), F.col("zone_b").alias("b"))), "overlap-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(f"node.{plan}", f"node.{label}", F.col(f"component.{label}").alias(f"group_{label}"), "group_size")
