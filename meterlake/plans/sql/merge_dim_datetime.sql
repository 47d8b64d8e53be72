WITH earlier AS (SELECT unnest([pickup_datetime, dropoff_datetime]) AS t FROM valid_trips),
later AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS t
    FROM current_bronze WHERE is_valid
)
SELECT t AS full_datetime, md5(t::VARCHAR) AS datetime_key, change
FROM (
    SELECT t, 'inserted' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT t, 'deleted' FROM (FROM earlier EXCEPT FROM later)
)
