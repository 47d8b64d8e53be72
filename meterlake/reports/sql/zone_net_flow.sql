WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS location_id,
        unnest([pickup_hour, hour(dropoff_datetime)]) AS hour_of_day, unnest([-1, 1]) AS cabs
    FROM valid_trips
),
hours AS (
    SELECT location_id, hour_of_day, count(*) FILTER (cabs = -1) AS pickups,
        count(*) FILTER (cabs = 1) AS dropoffs, dropoffs - pickups AS net_flow
    FROM (SELECT location_id, unnest(range(24)) AS hour_of_day FROM ends GROUP BY location_id)
    LEFT JOIN ends USING (location_id, hour_of_day)
    WHERE location_id IS NOT NULL GROUP BY location_id, hour_of_day
)
SELECT *,
    (sum(net_flow) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT AS running_net
FROM hours
