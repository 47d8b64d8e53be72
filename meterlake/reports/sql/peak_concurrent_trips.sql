WITH months AS (SELECT DISTINCT date_trunc('month', pickup_datetime) AS opening FROM valid_trips),
changes AS (
    SELECT unnest([pickup_datetime, dropoff_datetime]) AS instant, unnest([1, -1]) AS change
    FROM valid_trips
    UNION ALL
    SELECT unnest(range(opening, opening + INTERVAL 1 MONTH, INTERVAL 1 DAY)), 0 FROM months
),
levels AS (SELECT instant, sum(change) OVER (ORDER BY instant) AS under_way FROM changes)
SELECT instant::DATE AS trip_date, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM levels WHERE under_way > 0 AND date_trunc('month', instant) IN (FROM months) GROUP BY ALL
