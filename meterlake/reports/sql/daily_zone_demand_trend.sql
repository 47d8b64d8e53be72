WITH grid AS (
    SELECT pickup_location_id, unnest((SELECT list(trip_date) FROM trip_calendar)) AS pickup_date
    FROM valid_trips WHERE pickup_location_id IS NOT NULL GROUP BY pickup_location_id
),
daily AS (
    SELECT pickup_location_id, pickup_date AS trip_date, count(year_month) AS trips
    FROM grid LEFT JOIN valid_trips USING (pickup_location_id, pickup_date) GROUP BY ALL
)
SELECT *, avg(trips) OVER (by_date ROWS 6 PRECEDING) AS avg_7d,
    lag(trips, 7) OVER by_date AS trips_week_before,
    (sum(trips) OVER (
        PARTITION BY pickup_location_id, date_trunc('month', trip_date) ORDER BY trip_date
    ))::BIGINT AS month_to_date
FROM daily WINDOW by_date AS (PARTITION BY pickup_location_id ORDER BY trip_date)
