SELECT year_month, location_id, direction, zone, count(*) AS trips, avg(fare_amount) AS avg_fare,
    sum(coalesce(tolls_amount, 0)) AS tolls, sum(coalesce(airport_fee, 0)) AS airport_fees
FROM (
    SELECT *, unnest([pulocationid, dolocationid]) AS location_id,
        unnest(['from', 'to']) AS direction
    FROM valid_trips
)
JOIN zone_lookup ON locationid = location_id
WHERE service_zone = 'Airport' GROUP BY ALL
