-- Order ids stored more than once.
WITH v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT * FROM fleet_orders) GROUP BY order_id)
SELECT o.order_id, count(*) AS rows, any_value(v.versions) AS versions, count(DISTINCT fleet_id) AS fleets,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM fleet_orders o JOIN v ON v.order_id = o.order_id
GROUP BY o.order_id
HAVING count(*) >= 2
