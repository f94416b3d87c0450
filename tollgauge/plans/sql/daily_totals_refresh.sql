WITH versions AS (
    SELECT date, CASE WHEN after_toll AND touches_zone THEN congestion_surcharge END AS toll, true AS is_old,
           fleet = 'green'
           OR src_year * 12 + src_month NOT IN (SELECT src_year * 12 + src_month FROM yellow_reissues) AS is_new
    FROM {trip_facts}
    UNION ALL
    SELECT tpep_pickup_datetime::DATE,
           CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2025-01-05'
                 AND (pulocationid IN (FROM toll_zone) OR dolocationid IN (FROM toll_zone))
                THEN congestion_surcharge END,
           false, true
    FROM {latest_deliveries}
)
SELECT date, count(*) FILTER (is_old) AS trips_before, count(*) FILTER (is_new) AS trips,
       coalesce(sum(toll) FILTER (is_old), 0) AS revenue_before, coalesce(sum(toll) FILTER (is_new), 0) AS revenue
FROM versions
GROUP BY date
