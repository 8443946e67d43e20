-- Order volume, pre-orders, completed deliveries and mean delivery minutes per fleet-day after every row arrived.
SELECT fleet_id, created_date,
       count(*) AS order_rows,
       count(CASE WHEN is_preorder THEN 1 END) AS preorders,
       CAST(COALESCE(sum(len(list_filter(deliveries, lambda d: d.delivery_status = 'completed'))), 0) AS BIGINT) AS completed_deliveries,
       avg(timings.actual_delivery_time / 60) AS avg_delivery_time
FROM fleet_orders
GROUP BY fleet_id, created_date
