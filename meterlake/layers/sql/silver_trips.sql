SELECT year_month, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, trip_duration_minutes, pickup_hour
FROM valid_trips
