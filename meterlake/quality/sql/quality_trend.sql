WITH months AS (SELECT * FROM gated_files WHERE delivery_id IS NULL)
SELECT m.year_month, m.fare_mean, m.fare_median, m.distance_median,
    m.fare_mean / nullif(p.fare_mean, 0) AS fare_mean_ratio,
    m.fare_median / nullif(p.fare_median, 0) AS fare_median_ratio,
    m.distance_median / nullif(p.distance_median, 0) AS distance_median_ratio,
    m.passed
FROM months m
LEFT JOIN months p
    ON (p.year_month || '-01')::DATE + INTERVAL 1 MONTH = (m.year_month || '-01')::DATE
