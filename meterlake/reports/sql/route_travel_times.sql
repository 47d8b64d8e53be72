SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
    quantile_cont(micros / 6e7, 0.5) AS median_minutes,
    quantile_cont(micros / 6e7, 0.9) AS p90_minutes,
    sum(trip_distance) / sum(micros / 36e8) AS avg_mph
FROM valid_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
