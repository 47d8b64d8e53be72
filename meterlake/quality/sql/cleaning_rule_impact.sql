SELECT year_month, rule_name,
    count(*) FILTER (NOT ok) AS failed_rows,
    count(*) FILTER (NOT ok AND has_null) AS null_rows,
    count(*) FILTER (NOT ok AND rules_passed = 3) AS only_rule_rows,
    avg((NOT ok)::INT) AS failed_share
FROM (
    SELECT year_month,
        ok_duration::INT + ok_month::INT + ok_fare::INT + ok_distance::INT AS rules_passed,
        unnest(['duration', 'month', 'fare', 'distance']) AS rule_name,
        unnest([ok_duration, ok_month, ok_fare, ok_distance]) AS ok,
        unnest([
            tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL,
            tpep_pickup_datetime IS NULL, fare_amount IS NULL, trip_distance IS NULL
        ]) AS has_null
    FROM bronze
)
GROUP BY ALL
