SELECT year_month, bool_or(kind = 'delivery') AS refreshed,
    count(*) FILTER (kind = 'before' AND is_valid) AS rows_before,
    count(*) FILTER (kind = 'after' AND is_valid) AS rows_after,
    sum(if(is_valid, cents, 0))::BIGINT AS revenue_after_cents
FROM (
    SELECT year_month, 'before' AS kind, is_valid, 0 AS cents FROM bronze
    UNION ALL SELECT year_month, 'after', is_valid, total_cents FROM current_bronze
    UNION ALL SELECT year_month, 'delivery', false, 0 FROM deliveries
)
GROUP BY year_month
