-- Rows whose references lead nowhere or contradict run status.
WITH ids AS (SELECT DISTINCT unnest(deliveries).id AS id FROM fleet_orders)
SELECT 'outlier_without_delivery' AS kind, count(*) AS rows FROM delivery_outliers WHERE delivery_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
UNION ALL
SELECT 'sim_delivery_without_delivery', count(*) FROM sim_deliveries WHERE delivery_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
UNION ALL
SELECT 'sim_delivery_without_run', count(*) FROM sim_deliveries WHERE simulation_run_id NOT IN (SELECT id FROM sim_runs)
UNION ALL
SELECT 'statistics_without_run', count(*) FROM sim_statistics WHERE simulation_run_id NOT IN (SELECT id FROM sim_runs)
UNION ALL
SELECT 'run_without_experiment', count(*) FROM sim_runs WHERE experiment_id NOT IN (SELECT id FROM sim_experiments)
UNION ALL
SELECT 'statistics_of_uncompleted_run', count(*) FROM sim_statistics
WHERE simulation_run_id IN (SELECT id FROM sim_runs WHERE status_name <> 'completed')
