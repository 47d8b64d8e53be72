WITH due AS (
    SELECT strftime(unnest(generate_series(
        (min(year_month) || '-01')::DATE, (max(year_month) || '-01')::DATE, INTERVAL 1 MONTH
    )), '%Y-%m') AS year_month
    FROM (SELECT year_month FROM trip_records UNION SELECT year_month FROM task_attempts)
),
tested AS (
    SELECT year_month, first(task_state ORDER BY try_number DESC, attempt_id DESC) AS state
    FROM task_attempts WHERE task_name = 'test_models' GROUP BY year_month
),
months AS (
    SELECT year_month, row_count,
        state IS NOT DISTINCT FROM 'success' AS is_skipped,
        is_skipped OR coalesce(passed, false) AS is_published,
        (SELECT count(*) FROM valid_trips t WHERE t.year_month = due.year_month) AS valid_rows,
        (SELECT count(*) FROM joined_trips t WHERE t.year_month = due.year_month) AS joined_rows
    FROM due
    LEFT JOIN tested USING (year_month)
    LEFT JOIN (FROM gated_files WHERE delivery_id IS NULL) USING (year_month)
)
SELECT year_month,
    CASE
        WHEN is_skipped THEN 'skipped'
        WHEN row_count IS NULL THEN 'missing'
        WHEN NOT is_published THEN 'gate_failed'
        WHEN bool_or(is_published AND joined_rows < valid_rows) OVER (ORDER BY year_month)
            OR EXISTS (FROM payment_lookup WHERE payment_type NOT BETWEEN 0 AND 6)
            THEN 'tests_failed'
        ELSE 'success'
    END AS status,
    coalesce(row_count, 0) AS bronze_rows, if(is_published, valid_rows, 0) AS fact_rows
FROM months
