SELECT year_month, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, trip_distance, fare_amount, trip_duration_minutes, pickup_hour,
    a.zone AS pickup_zone, b.zone AS dropoff_zone
FROM valid_trips
LEFT JOIN zone_lookup a ON a.locationid = pulocationid
LEFT JOIN zone_lookup b ON b.locationid = dolocationid
