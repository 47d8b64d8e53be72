SELECT grouping(year_month, vendor_id, payment_type) AS rolled_up,
    year_month, vendor_id, payment_type,
    count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM valid_trips GROUP BY CUBE (year_month, vendor_id, payment_type) HAVING count(*) > 0
