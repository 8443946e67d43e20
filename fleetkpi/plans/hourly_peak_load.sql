-- Most orders open at once per fleet and hour, by counting the open orders at every instant where one may start.
WITH spans AS (
    SELECT fleet_id, order_id, epoch_us(created_at) AS s,
           epoch_us(created_at) + timings.actual_delivery_time * 1000000 AS e
    FROM fleet_orders WHERE is_preorder = false AND timings.actual_delivery_time > 0
),
news AS (
    SELECT fleet_id, s // 3600000000 AS h, count(DISTINCT order_id) AS n FROM spans GROUP BY ALL
),
riders AS (
    SELECT fleet_id, epoch_us(created_at) // 3600000000 AS h, sum(working_time) / 60 AS rider_hours
    FROM working_minutes GROUP BY ALL
),
hours AS (SELECT fleet_id, h FROM news UNION SELECT fleet_id, h FROM riders),
instants AS (
    SELECT fleet_id, h, h * 3600000000 AS x FROM hours
    UNION SELECT fleet_id, s // 3600000000, s FROM spans
),
levels AS (
    SELECT i.fleet_id, i.h, i.x, count(DISTINCT p.order_id) AS open_orders
    FROM instants i LEFT JOIN spans p ON p.fleet_id = i.fleet_id AND p.s <= i.x AND p.e > i.x
    GROUP BY ALL
),
peaks AS (SELECT fleet_id, h, max(open_orders) AS peak FROM levels GROUP BY ALL)
SELECT fleet_id, make_timestamptz(h * 3600000000) AS hour_start, coalesce(n, 0) AS new_orders, peak AS peak_open_orders,
       rider_hours, CASE WHEN rider_hours <> 0 THEN peak / rider_hours END AS peak_load
FROM hours JOIN peaks USING (fleet_id, h) LEFT JOIN news USING (fleet_id, h) LEFT JOIN riders USING (fleet_id, h)
