-- Distance-check coverage of deliveries per order day.
WITH pairs AS (
    SELECT DISTINCT created_date, delivery_id FROM (SELECT created_date, unnest(deliveries).id AS delivery_id FROM fleet_orders)
    WHERE delivery_id IS NOT NULL
    UNION ALL SELECT DISTINCT created_date, NULL FROM fleet_orders
),
per_id AS (SELECT delivery_id, count(*) AS n FROM delivery_outliers GROUP BY delivery_id),
per_day AS (
    SELECT delivery_id, created_date, count(*) AS n_day, count(CASE WHEN is_outlier_pickup_distance_manhattan IS NULL THEN 1 END) AS n_null
    FROM delivery_outliers GROUP BY delivery_id, created_date
)
SELECT p.created_date, count(p.delivery_id) AS deliveries,
       count(CASE WHEN i.n IS NULL AND p.delivery_id IS NOT NULL THEN 1 END) AS missing,
       count(CASE WHEN i.n >= 2 THEN 1 END) AS repeated,
       count(CASE WHEN i.n IS NOT NULL AND d.n_day IS NULL THEN 1 END) AS off_day_only,
       count(CASE WHEN d.n_null > 0 THEN 1 END) AS flag_null
FROM pairs p
LEFT JOIN per_id i ON i.delivery_id = p.delivery_id
LEFT JOIN per_day d ON d.delivery_id = p.delivery_id AND d.created_date = p.created_date
GROUP BY p.created_date
