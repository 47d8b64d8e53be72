SELECT year_month, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, trip_distance, fare_amount, total_amount
FROM (SELECT DISTINCT * FROM valid_trips)
