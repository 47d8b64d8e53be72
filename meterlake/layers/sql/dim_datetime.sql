SELECT md5(t::VARCHAR) AS datetime_key, t AS full_datetime, t::DATE AS trip_date,
    year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour,
    dayofweek(t) AS day_of_week, isodow(t) >= 6 AS is_weekend
FROM (SELECT DISTINCT unnest([pickup_datetime, dropoff_datetime]) AS t FROM valid_trips)
