-- Daily pre-order percentage over all fleets; days without a pre-order are absent.
SELECT created_date,
       count(CASE WHEN is_preorder THEN 1 END) / count(is_preorder) * 100 AS perc_preorders
FROM fleet_orders
GROUP BY created_date
HAVING count(CASE WHEN is_preorder THEN 1 END) > 0
ORDER BY created_date
