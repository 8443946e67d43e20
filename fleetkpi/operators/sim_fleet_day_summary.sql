-- Completed simulator results averaged per simulated fleet and date.
WITH sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
),
rows AS (
    SELECT *, CASE WHEN json_valid(tags) AND json_type(tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.fleet_id') END AS sim_fleet, CAST(try_strptime(CASE WHEN json_valid(tags) AND json_type(tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.date') END, '%Y-%m-%d') AS DATE) AS sim_day
    FROM sim WHERE run_status = 'completed' AND experiment_status = 'completed'
)
SELECT sim_fleet AS fleet_id, sim_day AS sim_date, count(DISTINCT simulation_run_id) AS runs, count(*) AS statistics_rows,
       avg(orders_delivered) AS mean_orders_delivered, avg(utr) AS mean_utr, avg(avg_delivery_time) AS mean_avg_delivery_time,
       avg(avg_bag_time) AS mean_avg_bag_time, avg(avg_time_to_pickup) AS mean_avg_time_to_pickup,
       avg(rider_hours) AS mean_rider_hours, avg(rate_stack) AS mean_rate_stack,
       avg(pct_customer_late) AS mean_pct_customer_late, avg(logistics_index) AS mean_logistics_index
FROM rows
WHERE sim_fleet IS NOT NULL AND sim_day IS NOT NULL
GROUP BY sim_fleet, sim_day
