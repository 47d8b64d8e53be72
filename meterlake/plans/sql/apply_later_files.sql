WITH published AS (
    SELECT year_month, delivery_id
    FROM gated_files LEFT JOIN deliveries USING (year_month, delivery_id)
    WHERE passed
    QUALIFY row_number() OVER (
        PARTITION BY year_month ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC
    ) = 1
),
facts AS (
    SELECT r.* FROM file_rows r JOIN published p
        ON r.year_month = p.year_month AND r.delivery_id IS NOT DISTINCT FROM p.delivery_id
    WHERE is_valid
),
by_month AS (
    SELECT year_month, count(*) AS trips, sum(total_amount) AS revenue,
        count(DISTINCT (tpep_pickup_datetime::DATE, pulocationid)) AS zone_days
    FROM facts GROUP BY year_month
),
times AS (
    SELECT strftime(time, '%Y-%m') AS year_month, count(DISTINCT time) AS n
    FROM (SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS time FROM facts)
    GROUP BY ALL
)
SELECT year_month, delivery_id,
    coalesce(trips, 0) AS silver_rows, coalesce(trips, 0) AS fact_rows,
    coalesce(revenue, 0) AS revenue, coalesce(zone_days, 0) AS summary_rows,
    coalesce(times.n, 0) AS datetime_rows
FROM (SELECT year_month FROM trip_records UNION SELECT year_month FROM deliveries)
LEFT JOIN published USING (year_month)
LEFT JOIN by_month USING (year_month)
LEFT JOIN times USING (year_month)
