-- Rider hours per fleet and stored day.
SELECT fleet_id, created_date, sum(working_time) / 60 AS working_hours
FROM working_minutes
GROUP BY fleet_id, created_date
