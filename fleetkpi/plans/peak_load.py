"""Hours in which a fleet runs short of riders: the most orders open at once beside the riders at work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, is_false, safe_div
from fleetkpi.session import stored_table


def _order_moments(orders: DataFrame) -> DataFrame:
    """Changes in the number of open orders: ``fleet_id, at, change``, and ``new_orders`` on the creation hour.

    An order may be stored several times with different spans. Each row counts
    from where the earlier ones have ended, so the order is open once.
    """
    start = F.unix_micros("created_at")
    seconds = F.col("timings.actual_delivery_time")
    spans = orders.where(is_false("is_preorder") & (seconds > 0)).select(
        "fleet_id", "order_id", start.alias("start"), (start + seconds * MICROS_PER_SECOND).alias("end"))
    versions = Window.partitionBy("fleet_id", "order_id").orderBy("start", "end")
    covered = F.max("end").over(versions.rowsBetween(Window.unboundedPreceding, -1))
    hour = F.col("start") - F.pmod("start", F.lit(MICROS_PER_HOUR))
    first_in_hour = ~hour.eqNullSafe(F.lag(hour).over(versions))
    spans = spans.select("fleet_id", "end", hour.alias("hour"), first_in_hour.cast("long").alias("new"),
                         F.least("end", F.greatest("start", covered)).alias("start"))

    def moment(at: str, change: int, new):
        return F.struct(F.col(at).alias("at"), F.lit(change).cast("long").alias("change"), new.alias("new_orders"))

    nothing = F.lit(None).cast("long")
    return spans.select("fleet_id", F.inline(F.array(moment("start", 1, nothing), moment("end", -1, nothing),
                                                     moment("hour", 0, F.col("new")))))


def hourly_peak_load(orders: DataFrame, working: DataFrame) -> DataFrame:
    """Most orders open at once, new orders and rider hours per fleet and hour with orders or riders.

    An order that isn't a pre-order is open from its creation until its
    delivery time has passed. The running count of open orders is taken within
    single minutes, which start from the sum of all earlier minutes, so a
    large fleet spreads over many tasks and only its minutes, which the
    calendar bounds, are summed in one.
    """
    at = F.unix_micros("created_at")
    work = working.select("fleet_id", (at - F.pmod(at, F.lit(MICROS_PER_HOUR))).alias("at"), F.lit(0).cast("long").alias("change"),
                          F.lit(0).cast("long").alias("new_orders"), "working_time")
    moments = stored_table(
        _order_moments(orders).unionByName(work, allowMissingColumns=True).groupBy("fleet_id", "at").agg(
            F.sum("change").alias("change"), F.sum("new_orders").alias("new_orders"),
            (F.sum("working_time") / F.lit(60)).alias("rider_hours"))
        .withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE)), "open_order_changes")

    earlier = Window.partitionBy("fleet_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("fleet_id", "minute").agg(F.sum("change").alias("change")).select(
        "fleet_id", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("open_before"))
    so_far = Window.partitionBy("fleet_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.join(minutes, ["fleet_id", "minute"]).select(
        "fleet_id", (F.col("at") - F.pmod("at", F.lit(MICROS_PER_HOUR))).alias("hour"), "new_orders", "rider_hours",
        (F.col("open_before") + F.sum("change").over(so_far)).alias("open"))
    # Only hours in which an order or a working row was created carry a count of new orders.
    hours = levels.groupBy("fleet_id", "hour").agg(
        F.sum("new_orders").alias("new_orders"), F.max("open").alias("peak_open_orders"),
        F.sum("rider_hours").alias("rider_hours")).where(F.col("new_orders").isNotNull())
    return hours.select("fleet_id", F.timestamp_micros("hour").alias("hour_start"), "new_orders", "peak_open_orders",
                        "rider_hours", safe_div(F.col("peak_open_orders"), F.col("rider_hours")).alias("peak_load"))
