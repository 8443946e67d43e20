-- Slice label of each experiment from its name.
SELECT id, name, CASE
    WHEN regexp_matches(name, 'slice_hourly_(.*)')
         AND regexp_matches(regexp_extract(name, 'slice_hourly_(.*)', 1), '[^_]+')
    THEN regexp_extract(regexp_extract(name, 'slice_hourly_(.*)', 1), '[^_]+')
    ELSE '100%' END AS threshold
FROM sim_experiments
