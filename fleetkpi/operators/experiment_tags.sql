-- Simulated fleet, date and year from each experiment's tags.
WITH t AS (
    SELECT id, CASE WHEN json_valid(tags) AND json_type(tags, '$.fleet_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.fleet_id') END AS fleet_id, CASE WHEN json_valid(tags) AND json_type(tags, '$.date') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(tags, '$.date') END AS experiment_date FROM sim_experiments
)
SELECT id, fleet_id, experiment_date, CAST(try_strptime(experiment_date, '%Y-%m-%d') AS DATE) AS sim_date,
       CASE WHEN regexp_full_match(substr(experiment_date, 1, 4), '[0-9]{4}') THEN CAST(substr(experiment_date, 1, 4) AS INTEGER) END AS year
FROM t
