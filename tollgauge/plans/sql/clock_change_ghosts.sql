-- The clocks go back from 02:00 to 01:00 on the first Sunday of November.
WITH flagged AS (
    SELECT *, make_date(year(dropoff_time), 11, 7) AS seventh, seventh - dayofweek(seventh)::INT AS sunday
    FROM {trip_facts}
    WHERE ghost AND NOT stationary
)
SELECT vendor_id, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount,
       congestion_surcharge, fraud_flag, minutes AS recorded_min, minutes + 60 AS elapsed_min
FROM flagged
WHERE pickup_time < sunday + INTERVAL 2 HOURS AND dropoff_time >= sunday + INTERVAL 1 HOUR
  AND (trip_distance / (greatest(elapsed_min::DOUBLE, 0.1) / 60) > 65 OR (elapsed_min < 1 AND fare > 20)) IS NOT TRUE
