SELECT year_month, bronze_rows, rejected_rows, fact_rows, coalesce(joined_rows, 0) AS joined_rows,
    bronze_cents, rejected_cents, fact_cents, coalesce(joined_cents, 0) AS joined_cents
FROM (
    SELECT year_month, count(*) AS bronze_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows, count(*) FILTER (is_valid) AS fact_rows,
        sum(total_cents)::BIGINT AS bronze_cents,
        sum(if(is_valid, 0, total_cents))::BIGINT AS rejected_cents,
        sum(if(is_valid, total_cents, 0))::BIGINT AS fact_cents
    FROM bronze GROUP BY year_month
)
LEFT JOIN (
    SELECT year_month, count(*) AS joined_rows, sum(total_cents)::BIGINT AS joined_cents
    FROM joined_trips GROUP BY year_month
) USING (year_month)
