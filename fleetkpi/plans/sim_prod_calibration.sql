-- Least-squares line predicting each production KPI from its simulated counterpart.
WITH deliveries AS (
    SELECT o.order_id, o.fleet_id, o.created_date, o.is_preorder,
           o.timings.actual_delivery_time AS actual_delivery_time,
           o.timings.order_delay AS order_delay,
           o.timings.to_vendor_time AS to_vendor_time,
           unnest(o.deliveries) AS d
    FROM fleet_orders o
),
flat AS (
    SELECT order_id, fleet_id, created_date, is_preorder, actual_delivery_time, order_delay, to_vendor_time,
           d.id AS delivery_id, d.is_primary AS is_primary, d.delivery_status AS delivery_status,
           d.stacked_deliveries AS stacked_deliveries, d.city_id AS city_id, d.created_at AS delivery_created_at,
           d.rider_near_restaurant_at AS rider_near_restaurant_at, d.rider_picked_up_at AS rider_picked_up_at,
           d.timings.bag_time AS bag_time, d.timings.delivery_delay AS delivery_delay
    FROM deliveries
),
comp AS (
    SELECT fleet_id, created_date,
           count(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN delivery_id END) AS deliveries,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN actual_delivery_time END) AS avg_delivery_time,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN bag_time END) AS avg_bag_time,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN to_vendor_time END) AS avg_time_to_pickup,
           avg(CASE WHEN delivery_delay >= 0 THEN delivery_delay END) AS avg_del_late,
           count(CASE WHEN stacked_deliveries >= 1 THEN delivery_id END) AS stacked_deliveries_count,
           count(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN 1 END) AS completed_rows,
           count(CASE WHEN delivery_delay >= 0 THEN 1 END) AS late_rows,
           count(CASE WHEN stacked_deliveries >= 1 THEN 1 END) AS stacked_rows
    FROM flat GROUP BY fleet_id, created_date
),
hours AS (
    SELECT fleet_id, created_date, sum(working_time) / 60 AS working_hours FROM working_minutes GROUP BY fleet_id, created_date
),
delivery_kpis AS (
    SELECT c.fleet_id, c.created_date, c.deliveries, c.avg_delivery_time, c.avg_bag_time, c.avg_time_to_pickup,
           c.avg_del_late, c.stacked_deliveries_count, h.working_hours
    FROM comp c JOIN hours h USING (fleet_id, created_date)
    WHERE c.completed_rows > 0 AND c.late_rows > 0 AND c.stacked_rows > 0
),
sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
),
sim_rows AS (
    SELECT *, CASE WHEN json_valid(tags) AND json_type(tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.fleet_id') END AS sim_fleet, CAST(try_strptime(CASE WHEN json_valid(tags) AND json_type(tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.date') END, '%Y-%m-%d') AS DATE) AS sim_day
    FROM sim
    WHERE run_status = 'completed' AND experiment_status = 'completed'
),
rows AS (
SELECT p.fleet_id, p.created_date, s.simulation_run_id,
       p.deliveries AS prod_deliveries, p.avg_delivery_time AS prod_avg_delivery_time,
       p.avg_bag_time AS prod_avg_bag_time, p.avg_time_to_pickup AS prod_avg_time_to_pickup,
       p.avg_del_late AS prod_avg_del_late,
       CASE WHEN p.deliveries <> 0 THEN p.stacked_deliveries_count * 100 / p.deliveries END AS prod_stack_rate,
       p.working_hours AS prod_working_hours,
       s.orders_delivered AS sim_orders_delivered, s.avg_delivery_time * 60 AS sim_avg_delivery_time,
       s.avg_bag_time * 60 AS sim_avg_bag_time, s.avg_time_to_pickup * 60 AS sim_avg_time_to_pickup,
       s.rider_hours AS sim_rider_hours, s.avg_delivery_late AS sim_avg_delivery_late, s.rate_stack AS sim_rate_stack
FROM delivery_kpis p
JOIN sim_rows s ON s.sim_fleet = p.fleet_id AND s.sim_day = p.created_date
),
long AS (
    SELECT 'deliveries' AS kpi, CAST(prod_deliveries AS DOUBLE) AS y, CAST(sim_orders_delivered AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'avg_delivery_time' AS kpi, CAST(prod_avg_delivery_time AS DOUBLE) AS y, CAST(sim_avg_delivery_time AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'avg_bag_time' AS kpi, CAST(prod_avg_bag_time AS DOUBLE) AS y, CAST(sim_avg_bag_time AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'avg_time_to_pickup' AS kpi, CAST(prod_avg_time_to_pickup AS DOUBLE) AS y, CAST(sim_avg_time_to_pickup AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'working_hours' AS kpi, CAST(prod_working_hours AS DOUBLE) AS y, CAST(sim_rider_hours AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'avg_del_late' AS kpi, CAST(prod_avg_del_late AS DOUBLE) AS y, CAST(sim_avg_delivery_late AS DOUBLE) AS x FROM rows
    UNION ALL
    SELECT 'stack_rate' AS kpi, CAST(prod_stack_rate AS DOUBLE) AS y, CAST(sim_rate_stack AS DOUBLE) AS x FROM rows
),
fit AS (
    SELECT kpi, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(x, y) AS r,
           var_pop(x) AS varx
    FROM long WHERE y IS NOT NULL AND x IS NOT NULL
    GROUP BY kpi
)
SELECT k.kpi, COALESCE(f.n, 0) AS n,
       CASE WHEN f.n >= 2 AND f.varx > 0 THEN f.slope END AS slope,
       CASE WHEN f.n >= 2 AND f.varx > 0 THEN f.intercept END AS intercept,
       CASE WHEN f.n >= 2 AND f.varx > 0 AND NOT isnan(f.r) THEN f.r * f.r END AS r2
FROM (VALUES ('deliveries'), ('avg_delivery_time'), ('avg_bag_time'), ('avg_time_to_pickup'), ('working_hours'),
             ('avg_del_late'), ('stack_rate')) AS k(kpi)
LEFT JOIN fit f ON f.kpi = k.kpi
