SELECT year_month, check_name, column_name, observed_value,
    coalesce(observed_value BETWEEN low AND high, false) AS success, passed AS month_success
FROM gated_files, LATERAL (
    VALUES ('mean', 'fare_amount', fare_mean, 15, 22),
        ('median', 'fare_amount', fare_median, 10, 16),
        ('quantile', 'trip_distance', distance_median, 1, 3),
        ('between', 'trip_distance', distance_share, 0.95, 1),
        ('not_null', 'fare_amount', fare_share, 1, 1)
) checks(check_name, column_name, observed_value, low, high)
WHERE delivery_id IS NULL
