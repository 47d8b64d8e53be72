SELECT year_month, vendorid AS vendor_id, count(*) AS row_count,
    count(*) - count(fare_amount) AS null_fares, avg(fare_amount) AS fare_mean,
    count(*) FILTER (trip_distance BETWEEN 0 AND 100) / nullif(count(trip_distance), 0)
        AS distance_share,
    (fare_mean BETWEEN 15 AND 22 AND distance_share >= 0.95 AND null_fares = 0) IS NOT TRUE AS alert
FROM trip_records GROUP BY year_month, vendorid
