SELECT year_month, vendor_id, count(*) AS trips, count(*) FILTER (gap <> 0) AS mismatched_trips,
    sum(gap)::BIGINT AS net_gap_cents, max(abs(gap))::BIGINT AS max_gap_cents
FROM (
    SELECT year_month, vendor_id, total_cents - list_sum([
        round(charge * 100)::BIGINT
        FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee]
    ]) AS gap
    FROM valid_trips WHERE total_amount IS NOT NULL
)
GROUP BY ALL
