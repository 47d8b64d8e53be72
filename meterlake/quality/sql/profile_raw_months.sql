SELECT year_month, count(*) AS row_count,
    min(fare_amount) AS fare_min, max(fare_amount) AS fare_max,
    avg(fare_amount) AS fare_avg, quantile_cont(fare_amount, 0.5) AS fare_median,
    min(trip_distance) AS distance_min, max(trip_distance) AS distance_max,
    avg(trip_distance) AS distance_avg,
    count(*) FILTER (fare_amount <= 0) AS fare_non_positive,
    count(*) FILTER (trip_distance <= 0) AS distance_non_positive,
    count(*) FILTER (passenger_count = 0) AS zero_passenger,
    count(*) FILTER (tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_before_pickup
FROM trip_records GROUP BY year_month
