SELECT vendor_id, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge
FROM {trip_facts}
WHERE src_year = 2025
