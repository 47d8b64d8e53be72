SELECT year_month, pickup_datetime, dropoff_datetime, isodow(pickup_datetime) >= 6 AS is_weekend,
    trip_duration_minutes, coalesce(vendor_name, 'Unknown') AS vendor_name, payment_type_name,
    a.borough AS pickup_borough, a.zone AS pickup_zone,
    b.borough AS dropoff_borough, b.zone AS dropoff_zone,
    trip_distance, fare_amount, tip_amount, total_amount
FROM valid_trips
LEFT JOIN vendor_lookup USING (vendor_id)
LEFT JOIN payment_lookup USING (payment_type)
LEFT JOIN zone_lookup a ON a.locationid = pulocationid
LEFT JOIN zone_lookup b ON b.locationid = dolocationid
