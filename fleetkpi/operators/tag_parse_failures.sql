-- Experiments whose tags give no simulated fleet or date, with the first reason that applies.
WITH k AS (
    SELECT id, name, tags, j,
           json_type(j) = 'OBJECT' AS is_object,
           json_type(j, '$.fleet_id') AS fleet_kind,
           json_type(j, '$.date') AS date_kind
    FROM (SELECT *, CASE WHEN json_valid(tags) THEN tags END AS j FROM sim_experiments)
), f AS (
    SELECT *,
           CASE WHEN fleet_kind NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.fleet_id') END AS fleet_id,
           CAST(try_strptime(CASE WHEN date_kind NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.date') END, '%Y-%m-%d') AS DATE) AS sim_date
    FROM k
)
SELECT id, name, tags,
       CASE WHEN tags IS NULL THEN 'tags_null'
            WHEN NOT coalesce(is_object, false) THEN 'malformed'
            WHEN fleet_kind IS NULL OR fleet_kind = 'NULL' THEN 'no_fleet'
            WHEN date_kind IS NULL OR date_kind = 'NULL' THEN 'no_date'
            WHEN date_kind IN ('OBJECT', 'ARRAY') THEN 'date_not_scalar'
            WHEN fleet_kind IN ('OBJECT', 'ARRAY') THEN 'fleet_not_scalar'
            WHEN sim_date IS NULL THEN 'date_unparsable'
       END AS reason
FROM f
WHERE fleet_id IS NULL OR sim_date IS NULL
