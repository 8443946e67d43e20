-- Delivery-grain KPIs per fleet and day.
WITH deliveries AS (
    SELECT o.order_id, o.fleet_id, o.created_date, o.is_preorder,
           o.timings.actual_delivery_time AS actual_delivery_time,
           o.timings.order_delay AS order_delay,
           o.timings.to_vendor_time AS to_vendor_time,
           unnest(o.deliveries) AS d
    FROM fleet_orders o
),
flat AS (
    SELECT order_id, fleet_id, created_date, is_preorder, actual_delivery_time, order_delay, to_vendor_time,
           d.id AS delivery_id, d.is_primary AS is_primary, d.delivery_status AS delivery_status,
           d.stacked_deliveries AS stacked_deliveries, d.city_id AS city_id, d.created_at AS delivery_created_at,
           d.rider_near_restaurant_at AS rider_near_restaurant_at, d.rider_picked_up_at AS rider_picked_up_at,
           d.timings.bag_time AS bag_time, d.timings.delivery_delay AS delivery_delay
    FROM deliveries
),
comp AS (
    SELECT fleet_id, created_date,
           count(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN delivery_id END) AS deliveries,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN actual_delivery_time END) AS avg_delivery_time,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN bag_time END) AS avg_bag_time,
           avg(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN to_vendor_time END) AS avg_time_to_pickup,
           avg(CASE WHEN delivery_delay >= 0 THEN delivery_delay END) AS avg_del_late,
           count(CASE WHEN stacked_deliveries >= 1 THEN delivery_id END) AS stacked_deliveries_count,
           count(CASE WHEN delivery_status = 'completed' AND is_preorder IS FALSE THEN 1 END) AS completed_rows,
           count(CASE WHEN delivery_delay >= 0 THEN 1 END) AS late_rows,
           count(CASE WHEN stacked_deliveries >= 1 THEN 1 END) AS stacked_rows
    FROM flat GROUP BY fleet_id, created_date
),
hours AS (
    SELECT fleet_id, created_date, sum(working_time) / 60 AS working_hours FROM working_minutes GROUP BY fleet_id, created_date
),
delivery_kpis AS (
    SELECT c.fleet_id, c.created_date, c.deliveries, c.avg_delivery_time, c.avg_bag_time, c.avg_time_to_pickup,
           c.avg_del_late, c.stacked_deliveries_count, h.working_hours
    FROM comp c JOIN hours h USING (fleet_id, created_date)
    WHERE c.completed_rows > 0 AND c.late_rows > 0 AND c.stacked_rows > 0
)
SELECT * FROM delivery_kpis
