SELECT year_month, borough,
    row_number() OVER (
        PARTITION BY year_month, borough
        ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
    ) AS place,
    pickup_location_id, dropoff_location_id, count(*) AS trips
FROM borough_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY year_month, borough, pickup_location_id, dropoff_location_id
QUALIFY place <= 5
