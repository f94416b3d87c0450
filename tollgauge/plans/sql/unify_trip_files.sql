SELECT src_year, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount,
       coalesce(recorded_surcharge, 0) AS congestion_surcharge
FROM {all_layouts}
WHERE fleet = 'green'
   OR src_year NOT IN (
       SELECT src_year FROM yellow_legacy WHERE greatest(abs(pulocationid), abs(dolocationid)) > pow(2, 63)
   )
