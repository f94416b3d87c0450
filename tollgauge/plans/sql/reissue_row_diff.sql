WITH delivered AS (SELECT * FROM {latest_deliveries}),
versions AS (
    SELECT * FROM yellow_trips SEMI JOIN delivered USING (src_year, src_month)
    UNION ALL BY NAME
    SELECT * FROM delivered SEMI JOIN yellow_trips USING (src_year, src_month)
)
SELECT src_year, src_month, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_time,
       tpep_dropoff_datetime AS dropoff_time, pulocationid AS pickup_loc, dolocationid AS dropoff_loc,
       trip_distance, fare_amount AS fare, total_amount, congestion_surcharge,
       count(*) - count(delivered_at) AS copies_before, count(delivered_at) AS copies_after
FROM versions
GROUP BY ALL
HAVING copies_before != copies_after
