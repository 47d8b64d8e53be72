WITH ranked AS (
    SELECT year_month, pickup_location_id, count(*) AS trips,
        rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC) AS zone_rank
    FROM valid_trips WHERE pickup_location_id IS NOT NULL
    GROUP BY year_month, pickup_location_id
)
SELECT m.*, p.zone_rank AS previous_rank, m.trips / p.trips AS growth_ratio
FROM ranked m
LEFT JOIN ranked p ON p.pickup_location_id = m.pickup_location_id
    AND (p.year_month || '-01')::DATE + INTERVAL 1 MONTH = (m.year_month || '-01')::DATE
