"""Production building blocks: order facts, delivery rows, rider hours.

Order-grain KPIs are computed from one row per order row and primary
delivery; delivery-grain KPIs from unnested deliveries. Both keep stored
copies of an order row, as the KPIs are defined over rows as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkpi.functions.expressions import (
    count_where,
    explode_fields,
    pick_fields,
    is_false,
    is_true,
    mean_of,
    micros_between,
    minutes_plus_seconds,
    waiting_as_reported,
)
from fleetkpi.operators.lookup import left_lookup
from fleetkpi.sources.tables import ALL, Scope

# Number of shuffle keys over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 1024

ORDER_FACT_COLUMNS = (
    "order_id", "fleet_id", "created_date", "created_at", "primary_delivery_id", "completed_n",
    "stack_del", "delivery_time", "bag_time", "del_late", "pickup_waiting", "time_to_pickup",
    "pickup_km", "dropoff_km",
)


def clean_distances(outliers: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Distances of the scope's days, kept only where their outlier flag is explicitly FALSE (km)."""
    return scope.days(outliers).select(
        "delivery_id",
        "created_date",
        F.when(is_false("is_outlier_pickup_distance_manhattan"), F.col("pickup_distance_manhattan")).alias("pickup_km"),
        F.when(is_false("is_outlier_dropoff_distance_manhattan"), F.col("dropoff_distance_manhattan")).alias("dropoff_km"),
    )


# Delivery fields that the per-order facts need, besides its bag time.
PRIMARY_FIELDS = {name: name for name in ("id", "is_primary", "delivery_status", "stacked_deliveries",
                                          "rider_near_restaurant_at", "rider_picked_up_at")}


def primary_rows(orders: DataFrame, scope: Scope = ALL, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per in-scope order row and primary delivery, before distance checks are attached.

    An order without a primary delivery (empty or NULL array included) keeps
    one row with a NULL primary id; two primaries give two rows. ``carry`` names
    further columns of ``orders`` to keep.
    """
    o = scope.apply(orders)
    arr = pick_fields("deliveries", PRIMARY_FIELDS)
    rows = o.select(
        "order_id",
        "fleet_id",
        "created_date",
        "created_at",
        "is_preorder",
        *carry,
        count_where(arr, lambda d: d["delivery_status"] == F.lit("completed")).alias("completed_n"),
        count_where(arr, lambda d: d["stacked_deliveries"] >= 1).alias("stack_del"),
        (F.col("timings.actual_delivery_time") / F.lit(60)).alias("delivery_time"),
        (mean_of(F.col("deliveries.timings.bag_time")) / F.lit(60)).alias("bag_time"),
        (F.col("timings.order_delay") / F.lit(60)).alias("del_late"),
        (F.col("timings.to_vendor_time") / F.lit(60)).alias("time_to_pickup"),
        micros_between("original_scheduled_pickup_at",
                       F.array_max("deliveries.rider_picked_up_at")).alias("schedule_offset_us"),
        F.explode_outer(F.filter(arr, lambda d: is_true(d["is_primary"]))).alias("p"),
    )
    wait_us = micros_between("p.rider_picked_up_at", "p.rider_near_restaurant_at")
    return rows.select(
        "*",
        F.col("p.id").alias("primary_delivery_id"),
        wait_us.alias("wait_us"),
        waiting_as_reported(wait_us).alias("pickup_waiting"),
        minutes_plus_seconds(F.col("schedule_offset_us")).alias("pickup_late_v"),
    ).drop("p")


def order_rows(orders: DataFrame, outliers: DataFrame, scope: Scope = ALL, same_day: bool = True,
               outlier_scope: Scope | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order row and primary delivery, with every per-order fact.

    An order without a primary delivery (empty or NULL array included) keeps
    one row with a NULL primary id. Each outlier row of the primary delivery
    (of the order's day when ``same_day``) gives its own row.

    Besides the columns of ``order_facts`` the result carries what other
    reports need: the raw outlier flags, whether an outlier row matched, the
    signed pickup offset against the schedule and the primary wait.
    """
    rows = primary_rows(orders, scope, carry)
    checks = outliers
    if same_day:
        checks = (outlier_scope or scope).days(checks)
    checks = checks.select(
        F.col("delivery_id").alias("_oid"),
        F.col("created_date").alias("_odate"),
        F.lit(True).alias("has_outlier"),
        F.col("pickup_distance_manhattan"),
        F.col("dropoff_distance_manhattan"),
        F.col("is_outlier_pickup_distance_manhattan").alias("pickup_flag"),
        F.col("is_outlier_dropoff_distance_manhattan").alias("dropoff_flag"),
    )
    # Orders without a primary delivery share the NULL key and would all land
    # in one shuffle partition. A salt, always 0 on the checks side and
    # spread only for NULL keys, scatters them without changing any match.
    salted = rows.withColumn(
        "_salt", F.when(F.col("primary_delivery_id").isNull(), F.pmod(F.xxhash64("order_id", "created_at"),
                                                                        F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0)))
    # Computed from the row rather than a literal, so the optimizer keeps it
    # as a join key instead of folding it into a filter.
    checks = checks.withColumn("_osalt", F.when(F.col("_oid").isNotNull(), F.lit(0).cast("bigint")))
    on = {"primary_delivery_id": "_oid", "_salt": "_osalt"} | ({"created_date": "_odate"} if same_day else {})
    joined = left_lookup(salted, checks, on)
    return joined.select(
        *[c for c in rows.columns],
        F.coalesce(F.col("has_outlier"), F.lit(False)).alias("has_outlier"),
        "pickup_flag",
        "dropoff_flag",
        F.when(is_false("pickup_flag"), F.col("pickup_distance_manhattan")).alias("pickup_km"),
        F.when(is_false("dropoff_flag"), F.col("dropoff_distance_manhattan")).alias("dropoff_km"),
    )


def order_facts(orders: DataFrame, outliers: DataFrame, scope: Scope = ALL, same_day: bool = True) -> DataFrame:
    """Per-order facts for order-grain KPIs (durations in minutes, distances in km)."""
    return order_rows(orders, outliers, scope, same_day).select(*ORDER_FACT_COLUMNS)


def working_rows(working: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Working-time rows in scope, with hours per row."""
    return scope.apply(working).select(
        "fleet_id", "created_date", "created_at", "working_time",
        (F.col("working_time") / F.lit(60)).alias("working_hrs"),
    )


def working_hours(working: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Rider hours per fleet and stored day: sum of working_time / 60."""
    return (
        scope.apply(working)
        .groupBy("fleet_id", "created_date")
        .agg((F.sum("working_time") / F.lit(60)).alias("working_hours"))
    )


def flatten_deliveries(orders: DataFrame, scope: Scope = ALL) -> DataFrame:
    """One row per delivery element, carrying its order's fields."""
    exploded = scope.apply(orders).select(
        "order_id", "fleet_id", "created_date", "is_preorder",
        F.col("timings.actual_delivery_time").alias("actual_delivery_time"),
        F.col("timings.order_delay").alias("order_delay"),
        F.col("timings.to_vendor_time").alias("to_vendor_time"),
        F.explode("deliveries").alias("d"),
    )
    return exploded.select(
        "order_id", "fleet_id", "created_date", "is_preorder",
        "actual_delivery_time", "order_delay", "to_vendor_time",
        F.col("d.id").alias("delivery_id"),
        F.col("d.is_primary").alias("is_primary"),
        F.col("d.delivery_status").alias("delivery_status"),
        F.col("d.stacked_deliveries").alias("stacked_deliveries"),
        F.col("d.city_id").alias("city_id"),
        F.col("d.created_at").alias("delivery_created_at"),
        F.col("d.rider_near_restaurant_at").alias("rider_near_restaurant_at"),
        F.col("d.rider_picked_up_at").alias("rider_picked_up_at"),
        F.col("d.timings.bag_time").alias("bag_time"),
        F.col("d.timings.delivery_delay").alias("delivery_delay"),
    )


# Output name -> path inside a delivery element.
DELIVERY_PATHS = {
    "delivery_id": "id",
    "is_primary": "is_primary",
    "delivery_status": "delivery_status",
    "stacked_deliveries": "stacked_deliveries",
    "city_id": "city_id",
    "delivery_created_at": "created_at",
    "rider_near_restaurant_at": "rider_near_restaurant_at",
    "rider_picked_up_at": "rider_picked_up_at",
    "bag_time": "timings.bag_time",
    "delivery_delay": "timings.delivery_delay",
}


def delivery_rows(orders: DataFrame, scope: Scope = ALL, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Unnested deliveries of in-scope order rows (days and fleets; no time window).

    Only the delivery ``fields`` named (all by default) are read from the
    nested array; the order's own columns are pruned by the optimizer.
    """
    wanted = {k: v for k, v in DELIVERY_PATHS.items() if fields is None or k in fields}
    exploded = scope.without_window().apply(orders).select(
        "order_id", "fleet_id", "created_date", "is_preorder",
        F.col("timings.actual_delivery_time").alias("actual_delivery_time"),
        F.col("timings.order_delay").alias("order_delay"),
        F.col("timings.to_vendor_time").alias("to_vendor_time"),
        explode_fields("deliveries", wanted).alias("d"),
    )
    return exploded.select(
        "order_id", "fleet_id", "created_date", "is_preorder", "actual_delivery_time", "order_delay",
        "to_vendor_time", *[F.col(f"d.{k}").alias(k) for k in wanted])


def completed_condition() -> Column:
    """Completed deliveries of orders explicitly flagged as not pre-ordered."""
    return (F.col("delivery_status") == F.lit("completed")) & is_false("is_preorder")


def in_window(scope: Scope, ts: str = "delivery_created_at") -> Column:
    return scope.window_condition(ts) if scope.has_window() else F.lit(True)


def unit_divisor(unit: str) -> float:
    try:
        return {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0}[unit]
    except KeyError as exc:
        raise ValueError(f"unknown unit {unit!r}") from exc


def completed_delivery_kpis(orders: DataFrame, scope: Scope = ALL, unit: str = "seconds") -> DataFrame:
    """Count and mean timings of completed non-pre-order deliveries per fleet and day.

    The time window, if any, applies to the delivery's own ``created_at``.
    """
    div = F.lit(unit_divisor(unit))
    c = delivery_rows(orders, scope, ("delivery_id", "delivery_status", "delivery_created_at", "bag_time")) \
        .where(completed_condition() & in_window(scope))
    return c.groupBy("fleet_id", "created_date").agg(
        F.count("delivery_id").alias("deliveries"),
        (F.avg("actual_delivery_time") / div).alias("avg_delivery_time"),
        (F.avg("bag_time") / div).alias("avg_bag_time"),
        (F.avg("to_vendor_time") / div).alias("avg_time_to_pickup"),
    )


def delivery_lateness(orders: DataFrame, scope: Scope = ALL, unit: str = "seconds") -> DataFrame:
    """Mean non-negative delivery delay per fleet and day, any status."""
    div = F.lit(unit_divisor(unit))
    late = delivery_rows(orders, scope, ("delivery_delay",)).where(F.col("delivery_delay") >= 0)
    return late.groupBy("fleet_id", "created_date").agg(
        (F.avg("delivery_delay") / div).alias("avg_del_late"),
        F.count(F.lit(1)).alias("late_deliveries"),
    )


def stacked_delivery_counts(orders: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Deliveries carried together with others (stacked_deliveries >= 1), any status."""
    stacked = delivery_rows(orders, scope, ("delivery_id", "stacked_deliveries")).where(F.col("stacked_deliveries") >= 1)
    return stacked.groupBy("fleet_id", "created_date").agg(
        F.count("delivery_id").alias("stacked_deliveries_count"))


def pickup_distance(orders: DataFrame, outliers: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Mean clean pickup metres over deliveries matched to a same-day outlier row."""
    d = delivery_rows(orders, scope, ("delivery_id", "delivery_created_at")).where(in_window(scope)) \
        .select("fleet_id", "created_date", "delivery_id")
    checks = scope.days(outliers).select(
        F.col("delivery_id").alias("_oid"),
        F.col("created_date").alias("_odate"),
        F.when(is_false("is_outlier_pickup_distance_manhattan"),
               F.col("pickup_distance_manhattan") * F.lit(1000)).alias("pickup_m"),
    )
    matched = d.join(checks, (d["delivery_id"] == checks["_oid"]) & (d["created_date"] == checks["_odate"]))
    return matched.groupBy("fleet_id", "created_date").agg(
        F.avg("pickup_m").alias("avg_pickup_distance_mtrs"),
        F.count(F.lit(1)).alias("matched"),
    )


def delivery_components(orders: DataFrame, scope: Scope = ALL, unit: str = "seconds") -> DataFrame:
    """Completed volume, mean timings, lateness and stacking from a single scan.

    One conditional aggregate replaces three separately filtered scans of the
    orders. ``*_rows`` columns tell whether each component exists for the
    fleet-day, so callers can keep or drop incomplete fleet-days.
    """
    div = F.lit(unit_divisor(unit))
    d = delivery_rows(orders, scope, ("delivery_id", "delivery_status", "stacked_deliveries", "delivery_created_at",
                                      "rider_near_restaurant_at", "rider_picked_up_at", "bag_time",
                                      "delivery_delay"))
    c = completed_condition() & in_window(scope)
    late = F.col("delivery_delay") >= 0
    stacked = F.col("stacked_deliveries") >= 1
    return d.groupBy("fleet_id", "created_date").agg(
        F.count(F.when(c, F.col("delivery_id"))).alias("deliveries"),
        (F.avg(F.when(c, F.col("actual_delivery_time"))) / div).alias("avg_delivery_time"),
        (F.avg(F.when(c, F.col("bag_time"))) / div).alias("avg_bag_time"),
        (F.avg(F.when(c, F.col("to_vendor_time"))) / div).alias("avg_time_to_pickup"),
        F.avg(F.when(c, micros_between("rider_picked_up_at", "rider_near_restaurant_at") / F.lit(1e6)))
        .alias("avg_pickup_waiting_s"),
        F.avg(F.when(late, F.col("delivery_delay"))).alias("avg_del_late"),
        F.count(F.when(stacked, F.col("delivery_id"))).alias("stacked_deliveries_count"),
        F.count_if(F.coalesce(c, F.lit(False))).alias("completed_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.coalesce(stacked, F.lit(False))).alias("stacked_rows"),
    )

