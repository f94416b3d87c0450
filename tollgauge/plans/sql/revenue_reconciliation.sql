WITH tolled AS (
    SELECT fleet, congestion_surcharge,
           CASE WHEN row_number() OVER same_trip > 1 THEN 'resent'
                WHEN fare < 0 THEN 'refund' WHEN ghost THEN 'ghost' ELSE 'sound' END AS kind
    FROM {trip_facts}
    WHERE src_year = 2025 AND after_toll AND touches_zone
    WINDOW same_trip AS (
        PARTITION BY fleet, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc,
                     trip_distance, fare, total_amount, congestion_surcharge
    )
)
SELECT fleet, line, count(*) FILTER (line IN (kind, 'reported')) AS trips,
       coalesce(sum(congestion_surcharge) FILTER (line IN (kind, 'reported')), 0) AS revenue
FROM (SELECT *, unnest(['reported', 'resent', 'refund', 'ghost', 'sound']) AS line FROM tolled)
GROUP BY fleet, line
