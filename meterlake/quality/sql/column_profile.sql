WITH figures AS (
    SELECT year_month, count(*) AS row_count,
        {
            'type': any_value(typeof(COLUMNS(* EXCLUDE year_month))),
            'filled': count(COLUMNS(* EXCLUDE year_month)),
            'different': count(DISTINCT COLUMNS(* EXCLUDE year_month))
        }
    FROM trip_records GROUP BY year_month
)
SELECT year_month, column_name,
    CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(f.type) END AS data_type,
    row_count, row_count - f.filled AS null_count, f.different AS distinct_count
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (year_month, row_count)) INTO NAME column_name VALUE f)
