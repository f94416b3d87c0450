SELECT vendor_id, count(*) AS ghost_count FROM {ghost_trip_audit} GROUP BY vendor_id
