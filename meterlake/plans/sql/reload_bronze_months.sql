WITH loads AS (
    SELECT *,
        (SELECT count(*) FROM trip_records t WHERE t.year_month = d.year_month) AS first_rows,
        (SELECT count(*) FROM trip_redeliveries r WHERE r.delivery_id = d.delivery_id)
            AS loaded_rows
    FROM deliveries d
),
replacements AS (
    SELECT *, coalesce(
        lag(loaded_rows) OVER (PARTITION BY year_month ORDER BY delivered_at, delivery_id),
        first_rows
    ) AS replaced_rows
    FROM loads
)
SELECT delivery_id, year_month, replaced_rows, loaded_rows,
    ((SELECT count(*) FROM trip_records)
        + sum(loaded_rows - replaced_rows) OVER (ORDER BY delivered_at, delivery_id))::BIGINT
        AS total_rows
FROM replacements
