SELECT borough, zone, count(*) AS trips
FROM valid_trips JOIN zone_lookup ON locationid = pulocationid
WHERE year_month = '2023-01'
    AND EXISTS (FROM gated_files WHERE year_month = '2023-01' AND delivery_id IS NULL AND passed)
    AND (SELECT count(*) FROM joined_trips WHERE year_month = '2023-01')
        = (SELECT count(*) FROM valid_trips WHERE year_month = '2023-01')
    AND NOT EXISTS (FROM payment_lookup WHERE payment_type NOT BETWEEN 0 AND 6)
GROUP BY ALL ORDER BY trips DESC, borough NULLS LAST, zone NULLS LAST LIMIT 3
