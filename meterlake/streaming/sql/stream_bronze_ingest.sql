SELECT year_month, count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup, sum(total_cents)::BIGINT AS total_cents
FROM bronze GROUP BY year_month
