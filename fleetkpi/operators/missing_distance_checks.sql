-- Distances without a flag, judged by the limit that contradicts the fewest flags of their fleet and leg.
WITH fleets AS (
    SELECT DISTINCT fleet_id, d.id AS delivery_id FROM (SELECT fleet_id, unnest(deliveries) AS d FROM fleet_orders)
),
legs AS (
    SELECT delivery_id, created_date, 'pickup' AS leg, pickup_distance_manhattan AS km, is_outlier_pickup_distance_manhattan AS flag
    FROM delivery_outliers
    UNION ALL
    SELECT delivery_id, created_date, 'dropoff', dropoff_distance_manhattan, is_outlier_dropoff_distance_manhattan
    FROM delivery_outliers
),
distances AS (
    SELECT legs.*, fleet_id FROM legs JOIN fleets USING (delivery_id) WHERE km IS NOT NULL AND NOT isnan(km)
),
flagged AS (
    SELECT fleet_id, leg, km, count(*) FILTER (flag) AS yes, count(*) FILTER (NOT flag) AS no
    FROM distances WHERE flag IS NOT NULL GROUP BY ALL
),
wrong AS (
    SELECT fleet_id, leg, km,
           coalesce(sum(yes) OVER (PARTITION BY fleet_id, leg ORDER BY km ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             + sum(no) OVER (PARTITION BY fleet_id, leg ORDER BY km ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n
    FROM flagged
    UNION ALL
    SELECT fleet_id, leg, NULL, sum(yes) FROM flagged GROUP BY ALL
),
limits AS (
    SELECT fleet_id, leg, km AS limit_km FROM wrong
    QUALIFY row_number() OVER (PARTITION BY fleet_id, leg ORDER BY n, km DESC NULLS FIRST) = 1
)
SELECT d.delivery_id, d.created_date, d.fleet_id, d.leg, d.km AS distance_km, l.limit_km, coalesce(d.km >= l.limit_km, FALSE) AS is_outlier
FROM distances d LEFT JOIN limits l USING (fleet_id, leg)
WHERE d.flag IS NULL
