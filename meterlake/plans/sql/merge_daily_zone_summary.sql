WITH sums AS (
    SELECT tpep_pickup_datetime::DATE AS trip_date, pulocationid AS pickup_location_id,
        count(*) FILTER (is_new) AS trips, sum(if(is_new, total_cents, 0))::BIGINT AS revenue_cents,
        count(*) FILTER (NOT is_new) AS old_trips, sum(if(is_new, 0, total_cents)) AS old_cents
    FROM (SELECT *, false AS is_new FROM bronze UNION ALL SELECT *, true FROM current_bronze)
    WHERE is_valid GROUP BY ALL
)
SELECT trip_date, pickup_location_id, trips, revenue_cents,
    CASE
        WHEN old_trips = 0 THEN 'inserted'
        WHEN trips = 0 THEN 'deleted'
        WHEN trips <> old_trips OR revenue_cents <> old_cents THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM sums
