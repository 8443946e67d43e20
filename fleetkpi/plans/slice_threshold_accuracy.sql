-- Relative error of the simulator against production per slice threshold, one window per simulation day, run and fleet.
WITH dl AS (SELECT fleet_id, unnest(deliveries) AS d FROM fleet_orders),
windows AS (
    SELECT sd.created_date AS sim_date, sd.simulation_run_id, dl.fleet_id,
           min(dl.d.created_at) AS start_ts, max(dl.d.created_at) AS end_ts
    FROM sim_deliveries sd JOIN dl ON dl.d.id = sd.delivery_id GROUP BY ALL
),
simulated AS (
    SELECT ss.created_date AS sim_date, ss.simulation_run_id,
           coalesce(nullif(regexp_extract(regexp_extract(se.name, 'slice_hourly_(.*)', 1), '[^_]+'), ''), '100%') AS threshold,
           avg(orders_delivered) AS s1, avg(avg_delivery_time) AS s2, avg(avg_time_to_pickup) AS s3, avg(rider_hours) AS s4
    FROM sim_statistics ss JOIN sim_runs sr ON sr.id = ss.simulation_run_id JOIN sim_experiments se ON se.id = sr.experiment_id
    WHERE se.name LIKE 'slice_%' GROUP BY ALL
),
replays AS (SELECT row_number() OVER () AS k, * FROM windows JOIN simulated USING (sim_date, simulation_run_id)),
orders_in AS (
    SELECT k, count(DISTINCT order_id) AS p1, avg(timings.actual_delivery_time) / 60 AS p2, avg(timings.to_vendor_time) / 60 AS p3
    FROM replays r JOIN fleet_orders o ON o.fleet_id = r.fleet_id AND o.created_at BETWEEN r.start_ts AND r.end_ts GROUP BY k
),
hours_in AS (
    SELECT k, sum(working_time) / 60 AS p4
    FROM replays r JOIN working_minutes w ON w.fleet_id = r.fleet_id AND w.created_at BETWEEN r.start_ts AND r.end_ts GROUP BY k
),
pairs AS (
    SELECT threshold, unnest([{'kpi': 'orders', 'p': p1, 's': s1}, {'kpi': 'avg_delivery_time', 'p': p2, 's': s2},
                              {'kpi': 'avg_time_to_pickup', 'p': p3, 's': s3}, {'kpi': 'working_hours', 'p': p4, 's': s4}]) AS v
    FROM replays LEFT JOIN orders_in USING (k) LEFT JOIN hours_in USING (k)
)
SELECT threshold, v.kpi, count(*) AS windows, avg((v.s - v.p) / v.p) AS mean_rel_error, avg(abs((v.s - v.p) / v.p)) AS mean_abs_rel_error
FROM pairs WHERE v.s IS NOT NULL AND v.p <> 0 GROUP BY ALL
