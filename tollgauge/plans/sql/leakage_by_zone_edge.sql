WITH RECURSIVE edges(here, there) AS (
    SELECT locationid, neighbour_id FROM zone_borders UNION SELECT neighbour_id, locationid FROM zone_borders
),
walks(from_inside, locationid, hops) AS (
    SELECT here IN (FROM toll_zone), here, 0 FROM edges
    UNION
    SELECT from_inside, there, hops + 1 FROM walks JOIN edges ON locationid = here
    WHERE hops < (SELECT count(DISTINCT here) FROM edges)
),
distances AS (
    SELECT locationid, min(hops) FILTER (from_inside) AS ring, min(hops) FILTER (NOT from_inside) AS depth
    FROM walks GROUP BY locationid
)
SELECT pickup.ring AS pickup_ring, dropoff.depth AS dropoff_depth, count(*) AS entering_trips,
       count(*) FILTER (leaks) AS leaked_trips, leaked_trips / entering_trips AS leakage_rate
FROM {entering_facts}
LEFT JOIN distances pickup ON pickup.locationid = pickup_loc
LEFT JOIN distances dropoff ON dropoff.locationid = dropoff_loc
GROUP BY pickup_ring, dropoff_depth
