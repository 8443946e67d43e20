-- KPIs of each fleet-day over the current version of every order.
WITH ranked AS (
    SELECT fleet_id, created_date, timings.actual_delivery_time AS delivery, timings.order_delay AS delay,
           timings.to_vendor_time AS pickup,
           row_number() OVER (PARTITION BY order_id ORDER BY created_date DESC, created_at DESC,
               timings.actual_delivery_time DESC NULLS LAST, fleet_id DESC, timings.order_delay DESC NULLS LAST,
               timings.to_vendor_time DESC NULLS LAST) AS place
    FROM fleet_orders
)
SELECT fleet_id, created_date, count(*) AS orders, avg(delivery) / 60 AS avg_delivery_time, avg(delay) / 60 AS avg_del_late,
       avg(pickup) / 60 AS avg_time_to_pickup, count(*) FILTER (delay >= 600) * 100.0 / count(*) AS order_delayed
FROM ranked WHERE place = 1
GROUP BY fleet_id, created_date
