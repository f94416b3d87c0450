-- Both fleets' trips with everything that the other statements ask of a single trip.
WITH recorded AS (
    SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, *
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT 'green' AS fleet, lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time, *
    FROM green_trips
),
named AS (
    SELECT fleet, src_year, src_month, vendorid AS vendor_id, pickup_time, dropoff_time,
           pulocationid AS pickup_loc, dolocationid AS dropoff_loc, trip_distance, fare_amount AS fare, total_amount,
           coalesce(congestion_surcharge, 0) AS congestion_surcharge, congestion_surcharge AS recorded_surcharge,
           list_sum([extra, tip_amount, tolls_amount, airport_fee]) AS other_charges,
           tip_amount, payment_type, ratecodeid, CAST(pickup_time AS DATE) AS date,
           date_diff('minute', date_trunc('minute', pickup_time), date_trunc('minute', dropoff_time)) AS minutes,
           pulocationid IN (SELECT locationid FROM toll_zone) AS pickup_in_zone,
           dolocationid IN (SELECT locationid FROM toll_zone) AS dropoff_in_zone
    FROM recorded
)
SELECT *,
       CASE WHEN minutes <= 0 THEN 0 ELSE trip_distance / (minutes / 60) END AS speed,
       coalesce(trip_distance / (greatest(minutes::DOUBLE, 0.1) / 60) > 65, false) AS impossible_speed,
       coalesce(minutes < 1 AND fare > 20, false) AS teleporter,
       coalesce(trip_distance = 0 AND fare > 0, false) AS stationary,
       impossible_speed OR teleporter OR stationary AS ghost,
       CASE WHEN impossible_speed THEN 'Impossible Physics' WHEN teleporter THEN 'Teleporter'
            WHEN stationary THEN 'Stationary Ride' ELSE 'OK' END AS fraud_flag,
       coalesce(minutes > 1 AND trip_distance > 0.1 AND speed < 100, false) AS plausible,
       coalesce(pickup_in_zone OR dropoff_in_zone, false) AS touches_zone,
       coalesce(dropoff_in_zone, false) AS ends_in_zone,
       coalesce(dropoff_in_zone AND NOT pickup_in_zone, false) AS enters_zone,
       coalesce(pickup_time >= TIMESTAMP '2025-01-05', false) AS after_toll,
       congestion_surcharge <= 0 AS leaks,
       CASE WHEN fare > 0 THEN (total_amount - fare) / fare ELSE 0 END AS tip_share
FROM named
