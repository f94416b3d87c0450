WITH ghosts AS (
    SELECT vendor_id, pickup_loc, pickup_time,
           lag(pickup_time) OVER (PARTITION BY vendor_id, pickup_loc ORDER BY pickup_time) AS previous
    FROM {trip_facts}
    WHERE ghost AND pickup_time IS NOT NULL
),
chained AS (
    SELECT *, max(pickup_time) FILTER (previous IS NULL OR pickup_time > previous + INTERVAL 60 MINUTES)
              OVER (PARTITION BY vendor_id, pickup_loc ORDER BY pickup_time) AS first_pickup
    FROM ghosts
)
SELECT vendor_id, pickup_loc, first_pickup, max(pickup_time) AS last_pickup, count(*) AS ghost_count
FROM chained
GROUP BY vendor_id, pickup_loc, first_pickup
HAVING ghost_count > 1
