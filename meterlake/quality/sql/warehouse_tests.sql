WITH cells(model_name, column_name, x, parent) AS (
    SELECT 'stg_trips',
        unnest(['pickup_datetime', 'dropoff_datetime', 'pickup_location_id',
            'dropoff_location_id', 'fare_amount']),
        unnest([pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR, pulocationid::VARCHAR,
            dolocationid::VARCHAR, fare_amount::VARCHAR]),
        NULL
    FROM valid_trips
    UNION ALL
    SELECT 'fact_trips',
        unnest(['trip_key', 'vendor_id', 'payment_type', 'pickup_location_id',
            'dropoff_location_id', 'pickup_datetime_key', 'dropoff_datetime_key']),
        unnest([(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)::VARCHAR,
            vendorid::VARCHAR, payment_type::VARCHAR, pulocationid::VARCHAR,
            dolocationid::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR]),
        unnest([NULL, 'dim_vendor', 'dim_payment', 'dim_location', 'dim_location',
            'dim_datetime', 'dim_datetime'])
    FROM valid_trips
    UNION ALL
    SELECT DISTINCT 'dim_datetime', 'datetime_key',
        unnest([pickup_datetime, dropoff_datetime])::VARCHAR, NULL
    FROM valid_trips
    UNION ALL SELECT DISTINCT 'dim_vendor', 'vendor_id', vendorid::VARCHAR, NULL FROM valid_trips
    UNION ALL SELECT 'dim_location', 'location_id', locationid::VARCHAR, NULL FROM zone_lookup
    UNION ALL SELECT 'dim_payment', 'payment_type', payment_type::VARCHAR, NULL FROM payment_lookup
),
tests(model_name, column_names, test_names) AS (
    VALUES
        ('stg_trips', ['pickup_datetime', 'dropoff_datetime', 'pickup_location_id',
            'dropoff_location_id', 'fare_amount'], ['not_null']),
        ('dim_datetime', ['datetime_key'], ['not_null', 'unique']),
        ('dim_location', ['location_id'], ['not_null', 'unique']),
        ('dim_vendor', ['vendor_id'], ['not_null', 'unique']),
        ('dim_payment', ['payment_type'], ['not_null', 'unique', 'accepted_values']),
        ('fact_trips', ['trip_key'], ['not_null', 'unique']),
        ('fact_trips', ['vendor_id', 'payment_type', 'pickup_location_id', 'dropoff_location_id',
            'pickup_datetime_key', 'dropoff_datetime_key'], ['not_null', 'relationships'])
),
offences(model_name, column_name, test_name) AS (
    SELECT model_name, column_name, 'not_null' FROM cells WHERE x IS NULL
    UNION ALL
    SELECT model_name, column_name, 'unique' FROM cells WHERE x IS NOT NULL
    GROUP BY model_name, column_name, x HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_payment', 'payment_type', 'accepted_values' FROM payment_lookup
    WHERE payment_type NOT BETWEEN 0 AND 6 GROUP BY payment_type
    UNION ALL
    SELECT c.model_name, c.column_name, 'relationships'
    FROM cells c ANTI JOIN cells p ON p.model_name = c.parent AND p.x = c.x
    WHERE c.x IS NOT NULL AND c.parent IS NOT NULL
)
SELECT model_name, column_name, test_name, count(o.test_name) AS failures,
    CASE
        WHEN failures = 0 THEN 'pass'
        WHEN column_name = 'trip_key' AND test_name = 'unique' THEN 'warn'
        ELSE 'error'
    END AS status
FROM (
    SELECT model_name, column_name, unnest(test_names) AS test_name
    FROM (SELECT model_name, unnest(column_names) AS column_name, test_names FROM tests)
)
LEFT JOIN offences o USING (model_name, column_name, test_name)
GROUP BY model_name, column_name, test_name
