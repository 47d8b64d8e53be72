SELECT
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [
            vendor_id::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            pickup_location_id::VARCHAR, dropoff_location_id::VARCHAR
        ]
    ], '-')) AS trip_key,
    year_month, vendor_id,
    md5(pickup_datetime::VARCHAR) AS pickup_datetime_key,
    md5(dropoff_datetime::VARCHAR) AS dropoff_datetime_key,
    pickup_location_id, dropoff_location_id, payment_type, passenger_count, trip_distance,
    trip_duration_minutes, pickup_hour, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
FROM valid_trips
