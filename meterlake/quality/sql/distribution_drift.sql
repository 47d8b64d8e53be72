WITH stacked AS (
    UNPIVOT (SELECT year_month, fare_amount, trip_distance FROM trip_records)
    ON fare_amount, trip_distance INTO NAME column_name VALUE x
),
both_months AS (
    SELECT year_month, column_name, x, 1 AS is_own FROM stacked
    UNION ALL
    SELECT strftime((year_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m'), column_name, x, 0
    FROM stacked
),
counted AS (
    SELECT year_month, column_name,
        sum(is_own) OVER whole AS n, sum(1 - is_own) OVER whole AS m,
        sum(is_own) OVER up_to AS own, sum(1 - is_own) OVER up_to AS previous
    FROM both_months
    WINDOW whole AS (PARTITION BY year_month, column_name),
        up_to AS (PARTITION BY year_month, column_name ORDER BY x)
)
SELECT year_month, column_name, n::BIGINT AS value_count, m::BIGINT AS previous_count,
    max(abs(own / n - previous / m)) AS max_gap
FROM counted WHERE n > 0 AND m > 0 GROUP BY ALL
