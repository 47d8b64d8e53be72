SELECT pickup_location_id, count(*) AS trips, count(*) FILTER (partners > 0) AS shareable_trips,
    (sum(partners) // 2)::BIGINT AS pairs
FROM (
    SELECT pickup_location_id, count(*) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    ) - 1 AS partners
    FROM valid_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
GROUP BY pickup_location_id
