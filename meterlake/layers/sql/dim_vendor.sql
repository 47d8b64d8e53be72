SELECT DISTINCT vendor_id, coalesce(vendor_name, 'Unknown') AS vendor_name
FROM valid_trips LEFT JOIN vendor_lookup USING (vendor_id)
