SELECT date, count(*) AS trips, sum(congestion_surcharge) AS revenue
FROM (
    SELECT DISTINCT date, fleet, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
           trip_distance, fare, total_amount, congestion_surcharge
    FROM {trip_facts}
    WHERE after_toll AND touches_zone
)
GROUP BY date
