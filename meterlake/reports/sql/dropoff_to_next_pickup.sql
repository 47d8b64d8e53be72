SELECT location_id, dropoff_hour, count(*) AS dropoffs, count(wait) AS matched,
    count(*) FILTER (wait <= 600) AS within_10_minutes, avg(wait) AS avg_wait_seconds
FROM (
    SELECT d.dolocationid AS location_id, hour(d.dropoff_datetime) AS dropoff_hour,
        (epoch_us(p.pickup_datetime) - epoch_us(d.dropoff_datetime)) / 1e6 AS wait
    FROM valid_trips d
    ASOF LEFT JOIN valid_trips p
        ON p.pulocationid = d.dolocationid AND d.dropoff_datetime <= p.pickup_datetime
)
WHERE location_id IS NOT NULL GROUP BY ALL
