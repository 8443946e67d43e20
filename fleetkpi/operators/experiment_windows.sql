-- Windows labelled with experiment and threshold.
WITH dl AS (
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
)
SELECT experiment_id, threshold, simulation_run_id, fleet_id, start_ts, end_ts, (DATE '1970-01-01' + CAST(floor(epoch_us(start_ts) / 86400000000) AS INTEGER)) AS ord_date
FROM experiment_windows
