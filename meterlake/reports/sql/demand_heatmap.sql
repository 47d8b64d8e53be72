WITH grid AS (
    SELECT borough, cell // 24 AS day_of_week, cell - 24 * (cell // 24) AS pickup_hour
    FROM (SELECT borough, unnest(range(168)) AS cell FROM borough_trips GROUP BY borough)
)
SELECT borough, day_of_week, pickup_hour, coalesce(n, 0) AS trips, trips / dates AS avg_trips
FROM grid
LEFT JOIN (
    SELECT borough, dayofweek(pickup_date) AS day_of_week, pickup_hour, count(*) AS n
    FROM borough_trips GROUP BY ALL
) USING (borough, day_of_week, pickup_hour)
LEFT JOIN (
    SELECT dayofweek(trip_date) AS day_of_week, count(*) AS dates FROM trip_calendar GROUP BY ALL
) USING (day_of_week)
