SELECT *, count(*) AS row_count
FROM (
    SELECT year_month, 'payment_type' AS column_name, payment_type::DOUBLE AS number_value,
        NULL::VARCHAR AS text_value
    FROM trip_records WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT year_month, 'ratecodeid', ratecodeid, NULL
    FROM trip_records WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6)
    UNION ALL
    SELECT year_month, 'store_and_fwd_flag', NULL, store_and_fwd_flag
    FROM trip_records WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
