-- Pickup against the originally scheduled pickup per fleet and day.
WITH o AS (
    SELECT fleet_id, created_date,
           epoch_us(original_scheduled_pickup_at)
             - epoch_us(list_max(list_transform(deliveries, lambda d: d.rider_picked_up_at))) AS offset_us
    FROM fleet_orders
),
v AS (
    SELECT *, CAST(sign(offset_us) * ((floor(abs(offset_us) / 60000000) % 60) + (floor(abs(offset_us) / 1000000) % 60)) AS DOUBLE) AS v
    FROM o
)
SELECT fleet_id, created_date,
       avg(CASE WHEN v > 0 THEN v END) AS pickup_late_as_source,
       avg(CASE WHEN offset_us < 0 THEN -offset_us / 60e6 END) AS pickup_late_minutes,
       count(CASE WHEN offset_us < 0 THEN 1 END) AS late_pickups
FROM v
GROUP BY fleet_id, created_date
