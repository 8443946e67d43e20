-- Daily counts of structural problems in the nested orders.
WITH r AS (
    SELECT *,
           len(list_filter(deliveries, lambda d: d.is_primary IS TRUE)) AS n_primary,
           COALESCE(len(list_filter(deliveries, lambda d: epoch_us(d.rider_picked_up_at) < epoch_us(d.rider_near_restaurant_at))), 0) > 0 AS early,
           COALESCE(len(list_filter(deliveries, lambda d: epoch_us(d.rider_picked_up_at) - epoch_us(d.rider_near_restaurant_at) >= 3600000000)), 0) > 0 AS long_wait
    FROM fleet_orders
),
d AS (
    SELECT created_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM fleet_orders) GROUP BY created_date
)
SELECT r.created_date, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders,
       count(*) - any_value(d.distinct_rows) AS copy_rows,
       count(CASE WHEN deliveries IS NULL THEN 1 END) AS null_deliveries,
       count(CASE WHEN len(deliveries) = 0 THEN 1 END) AS empty_deliveries,
       count(CASE WHEN len(deliveries) > 0 AND n_primary = 0 THEN 1 END) AS no_primary,
       count(CASE WHEN n_primary >= 2 THEN 1 END) AS multi_primary,
       count(CASE WHEN r.created_date <> (DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER)) THEN 1 END) AS late_partition,
       count(CASE WHEN early THEN 1 END) AS early_pickups,
       count(CASE WHEN long_wait THEN 1 END) AS long_waits
FROM r JOIN d ON d.created_date = r.created_date
GROUP BY r.created_date
