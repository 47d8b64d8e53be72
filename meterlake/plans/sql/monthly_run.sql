WITH months AS (
    SELECT year_month, passed, row_count,
        (SELECT count(*) FROM valid_trips t WHERE t.year_month = g.year_month) AS valid_rows,
        (SELECT count(*) FROM joined_trips t WHERE t.year_month = g.year_month) AS joined_rows
    FROM gated_files g WHERE delivery_id IS NULL
)
SELECT year_month,
    CASE
        WHEN NOT passed THEN 'gate_failed'
        WHEN bool_or(passed AND joined_rows < valid_rows) OVER (ORDER BY year_month)
            OR EXISTS (FROM payment_lookup WHERE payment_type NOT BETWEEN 0 AND 6)
            THEN 'tests_failed'
        ELSE 'success'
    END AS status,
    row_count AS bronze_rows, if(passed, valid_rows, 0) AS fact_rows
FROM months
