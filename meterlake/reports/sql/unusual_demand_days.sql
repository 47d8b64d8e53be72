WITH echoes AS (
    SELECT borough, pickup_date, unnest([0, 7, 14, 21, 28]) AS days_later FROM borough_trips
),
daily AS (
    SELECT borough, pickup_date + days_later AS trip_date,
        count(*) FILTER (days_later = 0) AS trips, count(*) FILTER (days_later > 0) / 4 AS baseline
    FROM echoes GROUP BY ALL
)
SELECT *, if(trips > baseline, 'high', 'low') AS direction
FROM daily
WHERE trip_date BETWEEN (SELECT min(pickup_date) + 28 FROM valid_trips)
        AND (SELECT max(pickup_date) FROM valid_trips)
    AND baseline >= 5 AND (trips > 1.5 * baseline OR trips < 0.5 * baseline)
