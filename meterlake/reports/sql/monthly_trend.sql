SELECT year_month, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM valid_trips GROUP BY year_month
