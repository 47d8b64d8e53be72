WITH pieces AS (
    SELECT year_month, count(*) AS n, sum(total_cents) AS cents
    FROM bronze GROUP BY year_month, day(tpep_pickup_datetime)
),
months AS (
    SELECT year_month, count(*) AS files_before, ceil(sum(n) / 1e6)::BIGINT AS allowed,
        files_before > allowed OR max(n) > 2e6 AS rewritten,
        sum(n)::BIGINT AS row_count, sum(cents)::BIGINT AS total_cents
    FROM pieces GROUP BY year_month
)
SELECT year_month, files_before, if(rewritten, allowed, files_before) AS files_after, rewritten,
    row_count, total_cents
FROM months
