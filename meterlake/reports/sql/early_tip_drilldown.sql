WITH airports AS (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airport')
SELECT pickup_hour,
    coalesce(pulocationid IN (FROM airports) OR dolocationid IN (FROM airports), false)
        AS is_airport,
    count(*) AS trips, avg(100 * tip_amount / fare_amount) AS avg_tip_pct,
    median(100 * tip_amount / fare_amount) AS median_tip_pct,
    100 * sum(tip_amount) / sum(fare_amount) AS pooled_tip_pct
FROM valid_trips WHERE payment_type = 1 AND tip_amount IS NOT NULL GROUP BY 1, 2
