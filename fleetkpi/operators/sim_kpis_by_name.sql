-- Statistics of completed runs whose experiment name matches slice_%.
WITH sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
)
SELECT experiment_id, name, simulation_run_id, created_date, orders_delivered, utr, avg_delivery_time, avg_bag_time,
       avg_time_to_pickup, rider_hours, avg_delivery_late, rate_stack, avg_distance_to_pickup, avg_pickup_late,
       avg_pickup_waiting, pct_customer_late, logistics_index
FROM sim
WHERE run_status = 'completed' AND experiment_status = 'completed' AND name LIKE 'slice_%'
