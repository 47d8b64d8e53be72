WITH pickups AS (
    SELECT pickup_location_id, pickup_datetime,
        pickup_datetime > INTERVAL 15 MINUTE + lag(pickup_datetime) OVER (
            PARTITION BY pickup_location_id ORDER BY pickup_datetime
        ) AS after_pause
    FROM valid_trips WHERE pickup_location_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY pickup_location_id ORDER BY pickup_datetime
    ) AS spell
    FROM pickups
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY pickup_location_id, spell
