SELECT 'fact_trips' AS table_name, count(*) AS row_count,
    count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
        AS distinct_keys
FROM valid_trips
UNION ALL
SELECT 'dim_datetime', count(DISTINCT t), count(DISTINCT t)
FROM (SELECT unnest([pickup_datetime, dropoff_datetime]) AS t FROM valid_trips)
UNION ALL
SELECT 'dim_vendor', count(*), count(vendorid) FROM (SELECT DISTINCT vendorid FROM valid_trips)
UNION ALL
SELECT 'dim_location', count(*), count(DISTINCT locationid) FROM zone_lookup
UNION ALL
SELECT 'dim_payment', count(*), count(DISTINCT payment_type) FROM payment_lookup
