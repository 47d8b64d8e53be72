WITH files AS (
    SELECT year_month, delivery_id, NULL AS delivered_at, passed, row_count
    FROM gated_files WHERE delivery_id IS NULL
    UNION ALL
    SELECT year_month, delivery_id, delivered_at, coalesce(passed, false), row_count
    FROM deliveries LEFT JOIN gated_files USING (year_month, delivery_id)
),
months AS (
    SELECT year_month, count(*) AS versions, count(*) FILTER (passed) AS passing_versions,
        first(files ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC) FILTER (passed) AS best
    FROM files GROUP BY year_month
)
SELECT year_month, versions, passing_versions,
    CASE WHEN passing_versions = 0 THEN 'none' WHEN best.delivery_id IS NULL THEN 'original'
        ELSE 'redelivery' END AS origin,
    best.delivery_id AS delivery_id, coalesce(best.row_count, 0) AS published_rows
FROM months
