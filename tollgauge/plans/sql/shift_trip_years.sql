SELECT vendor_id, fleet, pickup_time + INTERVAL 1 YEAR AS pickup_time, dropoff_time + INTERVAL 1 YEAR AS dropoff_time,
       pickup_loc, dropoff_loc, trip_distance, fare, total_amount, recorded_surcharge AS congestion_surcharge
FROM {trip_facts}
WHERE src_year = 2024
