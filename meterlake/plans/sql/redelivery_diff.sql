WITH earlier AS (
    SELECT b.* REPLACE (d.delivery_id AS delivery_id)
    FROM bronze b JOIN deliveries d USING (year_month)
),
later AS (SELECT * FROM file_rows WHERE delivery_id IS NOT NULL),
compared AS (
    SELECT delivery_id, total_cents, 0 AS change FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT delivery_id, total_cents, -1 FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT delivery_id, total_cents, 1 FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT delivery_id, year_month, count(*) FILTER (change = 0) AS unchanged_rows,
    count(*) FILTER (change = -1) AS removed_rows, count(*) FILTER (change = 1) AS added_rows,
    coalesce(sum(change * total_cents), 0)::BIGINT AS total_change_cents
FROM deliveries LEFT JOIN compared USING (delivery_id) GROUP BY ALL
