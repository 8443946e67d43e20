-- Completed runs' KPIs with durations in seconds.
WITH sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
)
SELECT simulation_run_id,
       CASE WHEN json_valid(tags) AND json_type(tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.fleet_id') END AS fleet_id,
       CASE WHEN json_valid(tags) AND json_type(tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.date') END AS experiment_date,
       orders_delivered, avg_delivery_time * 60 AS avg_delivery_time, avg_bag_time * 60 AS avg_bag_time,
       avg_time_to_pickup * 60 AS avg_time_to_pickup, rider_hours, avg_delivery_late, rate_stack
FROM sim
WHERE run_status = 'completed' AND experiment_status = 'completed'
