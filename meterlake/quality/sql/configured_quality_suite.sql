WITH numbers AS (
    SELECT year_month, [COLUMNS(* EXCLUDE (
        year_month, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
    ))::DOUBLE]
    FROM trip_records
),
sorted AS (
    SELECT year_month, target_column, count(*) AS row_count, count(x[1]) AS n,
        list(x[1] ORDER BY x[1]) FILTER (x[1] IS NOT NULL) AS xs
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE year_month) INTO NAME target_column VALUE x)
    GROUP BY ALL
),
observed AS (
    SELECT year_month, rule_id, rule_type, coalesce(mostly, 1) AS least_share,
        coalesce(min_value, '-inf') AS low, coalesce(max_value, 'inf') AS high,
        row_count IS NOT NULL AND (
            rule_type IN ('mean', 'between', 'not_null')
            OR rule_type = 'quantile' AND coalesce(quantile_level BETWEEN 0 AND 1, false)
        ) AS is_usable,
        quantile_level * (n - 1) AS place, xs, n, row_count
    FROM (SELECT unnest((SELECT list(DISTINCT year_month) FROM trip_records)) AS year_month, *
        FROM quality_rules)
    LEFT JOIN sorted USING (year_month, target_column)
)
SELECT year_month, rule_id,
    CASE WHEN is_usable THEN CASE rule_type
        WHEN 'mean' THEN list_avg(xs)
        WHEN 'quantile' THEN xs[floor(place)::BIGINT + 1] + (place - floor(place))
            * (xs[ceil(place)::BIGINT + 1] - xs[floor(place)::BIGINT + 1])
        WHEN 'between' THEN len([x FOR x IN xs IF x BETWEEN low AND high]) / nullif(n, 0)
        ELSE n / row_count
    END END AS observed_value,
    CASE
        WHEN NOT is_usable THEN 'invalid'
        WHEN rule_type IN ('mean', 'quantile') AND observed_value BETWEEN low AND high THEN 'pass'
        WHEN rule_type IN ('between', 'not_null') AND observed_value >= least_share THEN 'pass'
        ELSE 'fail'
    END AS status
FROM observed
