WITH feeds AS (
    SELECT year_month, vendorid AS vendor_id,
        avg(fare_amount) AS fare_mean, median(fare_amount) AS fare_median,
        median(trip_distance) AS distance_median,
        avg((trip_distance BETWEEN 0 AND 100)::INT) AS distance_share,
        count(fare_amount) / count(*) AS fare_share
    FROM trip_records GROUP BY ALL
)
SELECT year_month, vendor_id, check_name, column_name, observed_value,
    coalesce(observed_value BETWEEN low AND high, false) AS success
FROM feeds, LATERAL (
    VALUES ('mean', 'fare_amount', fare_mean, 15, 22),
        ('median', 'fare_amount', fare_median, 10, 16),
        ('quantile', 'trip_distance', distance_median, 1, 3),
        ('between', 'trip_distance', distance_share, 0.95, 1),
        ('not_null', 'fare_amount', fare_share, 1, 1)
) checks(check_name, column_name, observed_value, low, high)
