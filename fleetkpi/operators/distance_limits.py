"""Distances without an outlier flag, judged by the limit that the fleet's other flags suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import explode_fields
from fleetkpi.session import stored_table

FLEET_LEG = ["fleet_id", "leg"]


def leg_distances(orders: DataFrame, outliers: DataFrame) -> DataFrame:
    """One row per distance check, leg and fleet whose orders hold the delivery; rows without a distance drop out."""
    fleets = orders.select("fleet_id", explode_fields("deliveries", {"id": "id"}).alias("d")).select(
        "fleet_id", F.col("d.id").alias("delivery_id")).where(F.col("delivery_id").isNotNull()).distinct()
    leg = lambda name: F.struct(F.lit(name).alias("leg"), F.col(f"{name}_distance_manhattan").alias("distance_km"),
                                F.col(f"is_outlier_{name}_distance_manhattan").alias("flag"))
    legs = outliers.select("delivery_id", "created_date", F.inline(F.array(leg("pickup"), leg("dropoff"))))
    return legs.where(F.col("distance_km").isNotNull() & ~F.isnan("distance_km")).join(fleets, "delivery_id")


def distance_limits(distances: DataFrame) -> DataFrame:
    """The limit per fleet and leg that contradicts the fewest flags if distances from it on are outliers.

    NULL, which calls no distance an outlier, wins a tie, then the largest
    limit. Moving the limit up past a distance settles its TRUE flags wrongly
    and its FALSE flags rightly, so the best limit is where the running sum of
    these changes is lowest. Distances are dealt out by ranges, each task finds
    its own lowest point, and the sums of the ranges before it are added then.
    """
    change = F.when(F.col("flag"), 1).otherwise(-1)
    steps = distances.where(F.col("flag").isNotNull()).groupBy(*FLEET_LEG, "distance_km").agg(F.sum(change).alias("step"))
    dealt = stored_table(steps.repartitionByRange(*FLEET_LEG, "distance_km").withColumn("part", F.spark_partition_id()),
                         "distance_steps")
    earlier = (Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("step").over(Window.partitionBy(*FLEET_LEG, "part").orderBy("distance_km").rowsBetween(*earlier)), F.lit(0))
    parts = (dealt.withColumn("below", below).groupBy(*FLEET_LEG, "part")
             .agg(F.sum("step").alias("total"), F.min(F.struct("below", (-F.col("distance_km")).alias("km"))).alias("lowest")))
    start = F.coalesce(F.sum("total").over(Window.partitionBy(*FLEET_LEG).orderBy("part").rowsBetween(*earlier)), F.lit(0))
    wrong = parts.withColumn("start", start).groupBy(*FLEET_LEG).agg(
        F.min(F.struct((F.col("start") + F.col("lowest.below")).alias("wrong"), F.col("lowest.km").alias("km"))).alias("best"),
        F.sum("total").alias("none"))
    return wrong.select(*FLEET_LEG, F.when(F.col("best.wrong") < F.col("none"), -F.col("best.km")).alias("limit_km"))


def missing_distance_checks(orders: DataFrame, outliers: DataFrame) -> DataFrame:
    """Every distance whose flag is missing, with its fleet's limit and whether it reaches it."""
    distances = leg_distances(orders, outliers)
    return (distances.where(F.col("flag").isNull()).join(distance_limits(distances), FLEET_LEG, "left")
            .select("delivery_id", "created_date", *FLEET_LEG, "distance_km", "limit_km",
                    F.coalesce(F.col("distance_km") >= F.col("limit_km"), F.lit(False)).alias("is_outlier")))
