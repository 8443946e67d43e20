-- Pre-order share per fleet and day.
SELECT fleet_id, created_date,
       count(CASE WHEN is_preorder THEN 1 END) AS preorders,
       count(is_preorder) AS flagged,
       count(CASE WHEN is_preorder THEN 1 END) / count(is_preorder) * 100 AS perc_preorders
FROM fleet_orders
GROUP BY fleet_id, created_date
HAVING count(CASE WHEN is_preorder THEN 1 END) > 0
