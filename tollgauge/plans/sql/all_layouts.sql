-- The trips of all three layouts, as recorded.
SELECT fleet, src_year, src_month, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, recorded_surcharge
FROM {trip_facts}
UNION ALL
SELECT 'yellow', src_year, src_month,
       make_timestamp(tpep_pickup_datetime // 1000 - (tpep_pickup_datetime % 1000 < 0)::INT),
       make_timestamp(tpep_dropoff_datetime // 1000 - (tpep_dropoff_datetime % 1000 < 0)::INT),
       TRY_CAST(trunc(pulocationid) AS BIGINT), TRY_CAST(trunc(dolocationid) AS BIGINT),
       trip_distance, fare_amount, total_amount, NULL
FROM yellow_legacy
