-- Replayed-slice production KPIs beside the experiment's mean simulator KPIs.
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
      ON od.delivery_id = prim.p.id 
),
dl AS (
    SELECT o.fleet_id, unnest(o.deliveries) AS d FROM fleet_orders o
),
run_windows AS (
    SELECT sd.simulation_run_id, dl.fleet_id, min(dl.d.created_at) AS start_ts, max(dl.d.created_at) AS end_ts
    FROM sim_deliveries sd JOIN dl ON dl.d.id = sd.delivery_id
    GROUP BY sd.simulation_run_id, dl.fleet_id
),
labels AS (
    SELECT ss.simulation_run_id, sr.experiment_id, CASE
    WHEN regexp_matches(se.name, 'slice_hourly_(.*)')
         AND regexp_matches(regexp_extract(se.name, 'slice_hourly_(.*)', 1), '[^_]+')
    THEN regexp_extract(regexp_extract(se.name, 'slice_hourly_(.*)', 1), '[^_]+')
    ELSE '100%' END AS threshold
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
    WHERE se.name LIKE 'slice_%'
),
experiment_windows AS (
    SELECT l.experiment_id, l.threshold, w.simulation_run_id, w.fleet_id, w.start_ts, w.end_ts
    FROM run_windows w JOIN labels l ON l.simulation_run_id = w.simulation_run_id
),
start_days AS (
    SELECT DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER)) AS ord_date FROM run_windows
),
slice_orders AS (
    SELECT w.experiment_id, w.threshold, w.simulation_run_id, r.*
    FROM order_rows r
    JOIN experiment_windows w ON w.fleet_id = r.fleet_id AND r.created_at BETWEEN w.start_ts AND w.end_ts
    WHERE r.created_date IN (SELECT ord_date FROM start_days)
),
slice_work AS (
    SELECT w.experiment_id, w.threshold, w.simulation_run_id, m.fleet_id, m.created_date, m.working_time / 60 AS working_hrs
    FROM working_minutes m
    JOIN experiment_windows w ON w.fleet_id = m.fleet_id AND m.created_at BETWEEN w.start_ts AND w.end_ts
    WHERE m.created_date IN (SELECT ord_date FROM start_days)
),
stacked AS (
    SELECT experiment_id, threshold, simulation_run_id, fleet_id, created_date, order_id, 1 AS is_order, stack_del,
           delivery_time, bag_time, del_late, pickup_waiting, time_to_pickup, pickup_km, NULL::DOUBLE AS working_hrs
    FROM slice_orders
    UNION ALL
    SELECT experiment_id, threshold, simulation_run_id, fleet_id, created_date, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, NULL, NULL, working_hrs
    FROM slice_work
),
partial AS (
    SELECT experiment_id, fleet_id, created_date, threshold,
       count(DISTINCT order_id) AS orders,
       sum(stack_del) / count(is_order) * 100 AS stack_rate,
       avg(delivery_time) AS avg_delivery_time,
       avg(bag_time) AS avg_bag_time,
       avg(del_late) AS avg_del_late,
       avg(pickup_waiting) AS avg_pickup_waiting,
       avg(time_to_pickup) AS avg_time_to_pickup,
       avg(pickup_km) * 1000 AS pickup_distance_manhattan_mtrs,
       sum(working_hrs) AS working_hours
    FROM stacked
    GROUP BY experiment_id, fleet_id, created_date, threshold
),
sim_means AS (
    SELECT sr.experiment_id, count(DISTINCT ss.simulation_run_id) AS sim_runs,
           avg(ss.orders_delivered) AS sim_orders_delivered, avg(ss.avg_delivery_time) AS sim_avg_delivery_time,
           avg(ss.avg_bag_time) AS sim_avg_bag_time, avg(ss.avg_time_to_pickup) AS sim_avg_time_to_pickup,
           avg(ss.rider_hours) AS sim_rider_hours, avg(ss.rate_stack) AS sim_rate_stack,
           avg(ss.avg_pickup_waiting) AS sim_avg_pickup_waiting
    FROM sim_statistics ss JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    GROUP BY sr.experiment_id
)
SELECT p.experiment_id, p.fleet_id, p.created_date, p.threshold, p.orders, p.avg_delivery_time, p.avg_bag_time,
       p.avg_time_to_pickup, p.working_hours, p.stack_rate, p.avg_pickup_waiting, COALESCE(s.sim_runs, 0) AS sim_runs,
       s.sim_orders_delivered, s.sim_avg_delivery_time, s.sim_avg_bag_time, s.sim_avg_time_to_pickup,
       s.sim_rider_hours, s.sim_rate_stack, s.sim_avg_pickup_waiting
FROM partial p LEFT JOIN sim_means s ON s.experiment_id = p.experiment_id
