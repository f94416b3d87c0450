SELECT vendor_id, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount,
       congestion_surcharge, count(*) AS copies, count(DISTINCT (src_year, src_month)) AS files
FROM {trip_facts}
GROUP BY ALL
HAVING copies > 1
