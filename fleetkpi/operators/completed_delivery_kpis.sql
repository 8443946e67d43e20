-- Completed non-pre-order deliveries per fleet and day, seconds.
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
)
SELECT fleet_id, created_date, count(delivery_id) AS deliveries,
       avg(actual_delivery_time) AS avg_delivery_time, avg(bag_time) AS avg_bag_time,
       avg(to_vendor_time) AS avg_time_to_pickup
FROM flat
WHERE delivery_status = 'completed' AND is_preorder IS FALSE
GROUP BY fleet_id, created_date
