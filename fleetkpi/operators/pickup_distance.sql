-- Mean clean pickup metres over deliveries with a same-day outlier row.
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
SELECT f.fleet_id, f.created_date,
       avg(CASE WHEN od.is_outlier_pickup_distance_manhattan IS FALSE THEN od.pickup_distance_manhattan * 1000 END)
         AS avg_pickup_distance_mtrs,
       count(*) AS matched
FROM flat f
JOIN delivery_outliers od ON od.delivery_id = f.delivery_id AND od.created_date = f.created_date
GROUP BY f.fleet_id, f.created_date
