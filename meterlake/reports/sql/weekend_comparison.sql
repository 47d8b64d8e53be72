SELECT isodow(pickup_date) >= 6 AS is_weekend, count(*) AS trips, avg(fare_amount) AS avg_fare,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM valid_trips GROUP BY ALL
