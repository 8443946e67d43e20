-- Distances kept only where their outlier flag is explicitly false.
SELECT delivery_id, created_date,
       CASE WHEN is_outlier_pickup_distance_manhattan IS FALSE THEN pickup_distance_manhattan END AS pickup_km,
       CASE WHEN is_outlier_dropoff_distance_manhattan IS FALSE THEN dropoff_distance_manhattan END AS dropoff_km
FROM delivery_outliers
