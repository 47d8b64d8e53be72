WITH parts AS (
    SELECT *, epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(pickup_datetime, hour_start)) AS overlap
    FROM (
        SELECT pickup_datetime, dropoff_datetime, micros, fare_amount,
            unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR))
                AS hour_start
        FROM valid_trips
    )
)
SELECT hour_start, count(*) AS trips, sum(overlap) / 1e6 AS occupied_seconds,
    sum(fare_amount * overlap / micros) AS fare_earned
FROM parts WHERE strftime(hour_start, '%Y-%m') IN (SELECT year_month FROM valid_trips)
GROUP BY hour_start
