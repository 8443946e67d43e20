-- Order-grain production KPIs beside each completed simulation of the fleet-day.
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
),
stacked AS (
    SELECT fleet_id, created_date, order_id, 1 AS is_order, stack_del, delivery_time, bag_time, del_late,
           pickup_waiting, time_to_pickup, pickup_km, CASE WHEN pickup_late_v > 0 THEN pickup_late_v END AS pickup_late,
           NULL::DOUBLE AS working_hrs
    FROM order_rows
    UNION ALL
    SELECT fleet_id, created_date, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, working_time / 60
    FROM working_minutes
),
prod AS (
    SELECT fleet_id, created_date,
           count(is_order) AS deliveries,
           CASE WHEN count(is_order) > 0 THEN sum(stack_del) / count(is_order) * 100 END AS stack_rate,
           avg(delivery_time) AS avg_delivery_time,
           CASE WHEN sum(working_hrs) <> 0 THEN count(is_order) / sum(working_hrs) END AS utr,
           CASE WHEN count(is_order) > 0 THEN avg(delivery_time) * sum(working_hrs) / count(is_order) END AS logistics_index,
           avg(bag_time) AS avg_bag_time,
           avg(del_late) AS avg_del_late,
           avg(pickup_waiting) AS avg_pickup_waiting,
           avg(pickup_late) AS pickup_late,
           avg(time_to_pickup) AS avg_time_to_pickup,
           avg(pickup_km) * 1000 AS pickup_distance_manhattan_mtrs,
           sum(working_hrs) AS working_hours,
           CASE WHEN count(is_order) > 0 THEN count(CASE WHEN del_late >= 0 THEN 1 END) * 1 / count(is_order) END AS order_delayed
    FROM stacked
    GROUP BY fleet_id, created_date
),
sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
),
sim_rows AS (
    SELECT *, CASE WHEN json_valid(tags) AND json_type(tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.fleet_id') END AS sim_fleet, CASE WHEN json_valid(tags) AND json_type(tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.date') END AS experiment_date
    FROM sim
    WHERE run_status = 'completed' AND experiment_status = 'completed'
),
sim_dash AS (
    SELECT * FROM sim_rows
    WHERE regexp_full_match(substr(experiment_date, 1, 4), '[0-9]{4}') AND CAST(substr(experiment_date, 1, 4) AS INTEGER) >= 2022
),
dashboard AS (
    SELECT p.fleet_id, p.created_date, s.simulation_run_id, s.experiment_date,
           p.deliveries AS prod_deliveries, p.stack_rate AS prod_stack_rate, p.avg_delivery_time AS prod_avg_delivery_time,
           p.utr AS prod_utr, p.logistics_index AS prod_logistics_index, p.avg_bag_time AS prod_avg_bag_time,
           p.avg_del_late AS prod_avg_del_late, p.avg_pickup_waiting AS prod_avg_pickup_waiting,
           p.pickup_late AS prod_pickup_late, p.avg_time_to_pickup AS prod_avg_time_to_pickup,
           p.pickup_distance_manhattan_mtrs AS prod_pickup_distance_manhattan_mtrs, p.working_hours AS prod_working_hours,
           p.order_delayed AS prod_order_delayed,
           s.orders_delivered AS sim_orders_delivered, s.utr AS sim_utr, s.avg_delivery_time AS sim_avg_delivery_time,
           s.avg_bag_time AS sim_avg_bag_time, s.avg_time_to_pickup AS sim_avg_time_to_pickup,
           s.rider_hours AS sim_rider_hours, s.avg_delivery_late AS sim_avg_delivery_late, s.rate_stack AS sim_rate_stack,
           s.avg_distance_to_pickup AS sim_avg_distance_to_pickup, s.avg_pickup_late AS sim_avg_pickup_late,
           s.avg_pickup_waiting AS sim_avg_pickup_waiting, s.pct_customer_late AS sim_pct_customer_late,
           s.logistics_index AS sim_logistics_index
    FROM prod p
    JOIN sim_dash s ON s.sim_fleet = p.fleet_id AND CAST(try_strptime(s.experiment_date, '%Y-%m-%d') AS DATE) = p.created_date
)
SELECT * FROM dashboard
