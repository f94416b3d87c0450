WITH merged AS (
    SELECT * FROM yellow_trips ANTI JOIN yellow_reissues USING (src_year, src_month)
    UNION ALL BY NAME
    SELECT * FROM {latest_deliveries}
),
original AS (SELECT src_year, src_month, count(*) AS original_trips FROM yellow_trips GROUP BY ALL)
SELECT src_year, src_month,
       CASE WHEN original_trips IS NULL THEN 'inserted' WHEN delivered_at IS NULL THEN 'kept'
            ELSE 'replaced' END AS action,
       delivered_at, coalesce(original_trips, 0) AS trips_before, count(*) AS trips,
       sum(coalesce(fare_amount, 0)) AS fare_sum, sum(coalesce(congestion_surcharge, 0)) AS surcharge_sum
FROM merged LEFT JOIN original USING (src_year, src_month)
GROUP BY ALL
