SELECT pickup_hour, avg(100 * tip_amount / fare_amount) AS avg_tip_pct, count(*) AS trips
FROM valid_trips WHERE payment_type = 1 GROUP BY pickup_hour
