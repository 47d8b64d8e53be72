SELECT payment_type, count(*) AS row_count,
    count(*) - count(ratecodeid) AS missing_ratecode,
    count(*) - count(passenger_count) AS missing_passengers,
    count(*) - count(congestion_surcharge) AS missing_congestion,
    avg(fare_amount) AS avg_fare,
    count(*) FILTER (fare_amount <= 0) / count(*) AS bad_fare_share,
    coalesce(sum(total_amount), 0) / nullif(sum(sum(total_amount)) OVER (), 0) AS revenue_share
FROM trip_records GROUP BY payment_type
