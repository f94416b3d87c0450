SELECT date_trunc('hour', pickup_time) AS hour_start, vendor_id, count(*) AS entering_trips,
       count(*) FILTER (leaks) AS leaked_trips, leaked_trips / entering_trips AS leakage_rate,
       sum(congestion_surcharge) AS revenue
FROM {trip_facts}
WHERE after_toll AND enters_zone
GROUP BY hour_start, vendor_id
