SELECT date_trunc('hour', pickup_datetime) AS hour_start, pickup_location_id, count(*) AS trips,
    sum(coalesce(total_amount, 0)) AS revenue
FROM valid_trips GROUP BY ALL
