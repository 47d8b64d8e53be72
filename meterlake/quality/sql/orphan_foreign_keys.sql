SELECT column_name, missing_value, count(*) AS trips,
    min(year_month) AS first_month, max(year_month) AS last_month
FROM (
    SELECT 'pickup_location_id' AS column_name, pulocationid AS missing_value, year_month
    FROM valid_trips ANTI JOIN zone_lookup ON locationid = pulocationid
    UNION ALL
    SELECT 'dropoff_location_id', dolocationid, year_month
    FROM valid_trips ANTI JOIN zone_lookup ON locationid = dolocationid
    UNION ALL
    SELECT 'payment_type', payment_type, year_month
    FROM valid_trips ANTI JOIN payment_lookup USING (payment_type)
)
WHERE missing_value IS NOT NULL GROUP BY ALL
