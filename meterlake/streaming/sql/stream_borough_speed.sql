SELECT window_start, borough, count(*) AS trips, sum(trip_distance) / sum(micros / 36e8) AS avg_mph
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM borough_trips
)
GROUP BY ALL
