-- One row per experiment with tag fields, slice label and run counts.
WITH st AS (SELECT simulation_run_id, count(*) AS n FROM sim_statistics GROUP BY simulation_run_id),
r AS (
    SELECT sr.experiment_id, count(*) AS runs, count(CASE WHEN sr.status_name = 'completed' THEN 1 END) AS completed_runs,
           COALESCE(sum(st.n), 0) AS statistics_rows,
           count(CASE WHEN sr.status_name = 'completed' AND st.n IS NULL THEN 1 END) AS completed_without_statistics
    FROM sim_runs sr LEFT JOIN st ON st.simulation_run_id = sr.id
    GROUP BY sr.experiment_id
)
SELECT e.id, e.name, e.status_name, CASE WHEN json_valid(e.tags) AND json_type(e.tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e.tags, '$.fleet_id') END AS fleet_id,
       CAST(try_strptime(CASE WHEN json_valid(e.tags) AND json_type(e.tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e.tags, '$.date') END, '%Y-%m-%d') AS DATE) AS sim_date,
       CASE
    WHEN regexp_matches(e.name, 'slice_hourly_(.*)')
         AND regexp_matches(regexp_extract(e.name, 'slice_hourly_(.*)', 1), '[^_]+')
    THEN regexp_extract(regexp_extract(e.name, 'slice_hourly_(.*)', 1), '[^_]+')
    ELSE '100%' END AS threshold,
       COALESCE(r.runs, 0) AS runs, COALESCE(r.completed_runs, 0) AS completed_runs,
       CAST(COALESCE(r.statistics_rows, 0) AS BIGINT) AS statistics_rows,
       COALESCE(r.completed_without_statistics, 0) AS completed_without_statistics
FROM sim_experiments e LEFT JOIN r ON r.experiment_id = e.id
