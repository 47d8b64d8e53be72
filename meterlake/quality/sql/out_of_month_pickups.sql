WITH filed AS (
    SELECT year_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
        date_diff('month', tpep_pickup_datetime, (year_month || '-01')::DATE) AS months_late,
        struct_pack(*COLUMNS(* EXCLUDE year_month)) AS content
    FROM trip_records
)
SELECT f.year_month, f.pickup_month, f.months_late, count(*) AS row_count,
    count(twin.year_month) AS also_in_own_month
FROM filed f
LEFT JOIN (SELECT DISTINCT year_month, content FROM filed) twin
    ON twin.year_month = f.pickup_month AND twin.content IS NOT DISTINCT FROM f.content
WHERE f.pickup_month <> f.year_month
GROUP BY ALL
