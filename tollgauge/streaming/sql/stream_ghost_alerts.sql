SELECT fleet, vendor_id, pickup_time, dropoff_time, pickup_loc, zone_name, trip_distance, fare, fraud_flag
FROM {trip_facts} LEFT JOIN zone_lookup ON pickup_loc = locationid
WHERE ghost
