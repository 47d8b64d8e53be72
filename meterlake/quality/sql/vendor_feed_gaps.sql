SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT vendor_id,
        lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
        pickup_datetime AS gap_end
    FROM valid_trips WHERE vendor_id IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 2 HOUR
