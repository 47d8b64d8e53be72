WITH tasks AS (
    SELECT year_month, unnest([1, 2, 3, 4, 5]) AS step,
        unnest(['download', 'load_bronze', 'validate_bronze', 'build_models', 'test_models'])
            AS task_name
    FROM (SELECT DISTINCT year_month FROM task_attempts)
),
states AS (
    SELECT year_month, step, task_name,
        coalesce(first(task_state ORDER BY try_number DESC, attempt_id DESC), '') AS state
    FROM tasks LEFT JOIN task_attempts USING (year_month, task_name) GROUP BY ALL
),
runs AS (
    SELECT year_month,
        arg_min(task_name, step) FILTER (state <> 'success') AS open_task,
        arg_min(task_name, step) FILTER (state = 'failed') AS failed_task,
        bool_or(step = 2 AND state IN ('success', 'running'))
            OR NOT bool_or(step <= 2 AND state = 'failed') AS is_loaded
    FROM states GROUP BY year_month
)
SELECT year_month,
    CASE WHEN open_task IS NULL THEN 'complete' WHEN open_task = failed_task THEN 'blocked'
        ELSE 'resumed' END AS action,
    open_task, failed_task, if(is_loaded, coalesce(n, 0), 0) AS bronze_rows
FROM runs
LEFT JOIN (SELECT year_month, count(*) AS n FROM trip_records GROUP BY ALL) USING (year_month)
