SELECT vendor_id, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount,
       congestion_surcharge, minutes AS duration_min, speed AS speed_mph, fraud_flag
FROM {trip_facts}
WHERE src_year = 2025 AND ghost
