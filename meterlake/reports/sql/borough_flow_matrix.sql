SELECT t.borough AS pickup_borough, coalesce(z.borough, 'Unknown') AS dropoff_borough,
    count(*) AS trips, sum(total_amount) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY t.borough) AS origin_share
FROM borough_trips t LEFT JOIN zone_lookup z ON locationid = dolocationid GROUP BY 1, 2
