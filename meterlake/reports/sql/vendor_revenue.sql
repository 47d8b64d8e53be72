SELECT coalesce(vendor_name, 'Unknown') AS vendor_name, count(*) AS trips,
    sum(total_amount) AS revenue
FROM valid_trips LEFT JOIN vendor_lookup USING (vendor_id) GROUP BY 1
