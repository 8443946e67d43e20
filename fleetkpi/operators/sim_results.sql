-- Statistics rows with their completed run and experiment.
WITH sim AS (
    SELECT ss.*, sr.experiment_id, sr.status_name AS run_status, se.name, se.status_name AS experiment_status, se.tags
    FROM sim_statistics ss
    JOIN sim_runs sr ON sr.id = ss.simulation_run_id
    JOIN sim_experiments se ON se.id = sr.experiment_id
)
SELECT simulation_run_id, created_date, experiment_id, run_status, name, experiment_status, tags
FROM sim
WHERE run_status = 'completed' AND experiment_status = 'completed'
