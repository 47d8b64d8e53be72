WITH due AS (
    SELECT strftime(unnest(generate_series(
        (min(year_month) || '-01')::DATE, (max(year_month) || '-01')::DATE, INTERVAL 1 MONTH
    )), '%Y-%m') AS year_month
    FROM (SELECT year_month FROM trip_records UNION SELECT year_month FROM task_attempts)
),
tested AS (
    SELECT year_month, first(task_state ORDER BY try_number DESC, attempt_id DESC) AS state
    FROM task_attempts WHERE task_name = 'test_models' GROUP BY year_month
)
SELECT year_month,
    CASE WHEN state = 'success' THEN 'skipped' WHEN n IS NULL THEN 'missing' ELSE 'loaded' END
        AS action,
    if(action = 'loaded', n, 0) AS loaded_rows, coalesce(n, 0) AS bronze_rows
FROM due
LEFT JOIN tested USING (year_month)
LEFT JOIN (SELECT year_month, count(*) AS n FROM trip_records GROUP BY ALL) USING (year_month)
