SELECT year_month, borough, count(*) AS trips,
    count(*) FILTER (payment_type = 1) / count(*) AS card_share,
    count(*) FILTER (payment_type = 2) / count(*) AS cash_share,
    count(*) FILTER (payment_type = 0) / count(*) AS unrecorded_share,
    count(*) FILTER (coalesce(payment_type, -1) NOT IN (0, 1, 2)) / count(*) AS other_share
FROM borough_trips GROUP BY ALL
