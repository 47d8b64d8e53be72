SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    year_month, count(*) AS trips, count(DISTINCT t) AS variants,
    if(count(DISTINCT t) = 1, 'exact_repeat', 'different_trips') AS kind,
    min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM valid_trips t GROUP BY ALL HAVING count(*) > 1
