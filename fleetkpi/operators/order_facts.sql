-- Per-order facts with the primary delivery and same-day outlier rows.
WITH base AS (
    SELECT order_id, fleet_id, created_date, created_at, is_preorder,
           COALESCE(len(list_filter(deliveries, lambda d: d.id IS NOT NULL AND d.delivery_status = 'completed')), 0) AS completed_n,
           COALESCE(len(list_filter(deliveries, lambda d: d.id IS NOT NULL AND d.stacked_deliveries >= 1)), 0) AS stack_del,
           timings.actual_delivery_time / 60 AS delivery_time,
           list_avg(list_transform(deliveries, lambda d: d.timings.bag_time)) / 60 AS bag_time,
           timings.order_delay / 60 AS del_late,
           timings.to_vendor_time / 60 AS time_to_pickup,
           epoch_us(original_scheduled_pickup_at)
             - epoch_us(list_max(list_transform(deliveries, lambda d: d.rider_picked_up_at))) AS offset_us,
           list_filter(deliveries, lambda d: d.is_primary IS TRUE) AS prims
    FROM fleet_orders
),
prim AS (
    SELECT * EXCLUDE (prims), unnest(CASE WHEN prims IS NULL OR len(prims) = 0 THEN [NULL] ELSE prims END) AS p
    FROM base
),
order_rows AS (
    SELECT prim.* EXCLUDE (p), p.id AS primary_delivery_id,
           epoch_us(p.rider_picked_up_at) - epoch_us(p.rider_near_restaurant_at) AS wait_us,
           sign(epoch_us(p.rider_picked_up_at) - epoch_us(p.rider_near_restaurant_at))
             * ((floor(abs(epoch_us(p.rider_picked_up_at) - epoch_us(p.rider_near_restaurant_at)) / 60000000) % 60)
                + (floor(abs(epoch_us(p.rider_picked_up_at) - epoch_us(p.rider_near_restaurant_at)) / 1000000) % 60) / 60.0)
             AS pickup_waiting,
           CAST(sign(offset_us) * ((floor(abs(offset_us) / 60000000) % 60) + (floor(abs(offset_us) / 1000000) % 60)) AS DOUBLE)
             AS pickup_late_v,
           od.delivery_id IS NOT NULL AS has_outlier,
           od.is_outlier_pickup_distance_manhattan AS pickup_flag,
           od.is_outlier_dropoff_distance_manhattan AS dropoff_flag,
           CASE WHEN od.is_outlier_pickup_distance_manhattan IS FALSE THEN od.pickup_distance_manhattan END AS pickup_km,
           CASE WHEN od.is_outlier_dropoff_distance_manhattan IS FALSE THEN od.dropoff_distance_manhattan END AS dropoff_km
    FROM prim
    LEFT JOIN delivery_outliers od
      ON od.delivery_id = prim.p.id AND od.created_date = prim.created_date
)
SELECT order_id, fleet_id, created_date, created_at, primary_delivery_id, completed_n, stack_del,
       delivery_time, bag_time, del_late, pickup_waiting, time_to_pickup, pickup_km, dropoff_km
FROM order_rows
