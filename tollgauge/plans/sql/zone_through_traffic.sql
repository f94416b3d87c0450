WITH RECURSIVE edges(here, there) AS (
    SELECT locationid, neighbour_id FROM zone_borders UNION SELECT neighbour_id, locationid FROM zone_borders
),
routes AS (
    SELECT pickup_loc, dropoff_loc, count(*) AS trips, count(*) FILTER (leaks) AS uncharged_trips,
           sum(congestion_surcharge) AS revenue
    FROM {trip_facts}
    WHERE src_year = 2025 AND after_toll AND NOT touches_zone AND pickup_loc != dropoff_loc
    GROUP BY pickup_loc, dropoff_loc
),
walks(avoids_zone, origin, node, hops) USING KEY (avoids_zone, origin, node) AS (
    SELECT DISTINCT unnest([true, false]), pickup_loc, pickup_loc, 0 FROM routes
    UNION
    SELECT DISTINCT walk.avoids_zone, walk.origin, there, walk.hops + 1
    FROM walks walk
    JOIN edges ON walk.node = here
    ANTI JOIN recurring.walks seen
        ON seen.avoids_zone = walk.avoids_zone AND seen.origin = walk.origin AND seen.node = there
    WHERE NOT (walk.avoids_zone AND there IN (SELECT locationid FROM toll_zone))
),
ways AS (
    SELECT origin AS pickup_loc, node AS dropoff_loc, min(hops) AS direct_borders,
           min(hops) FILTER (avoids_zone) AS detour_borders
    FROM walks
    GROUP BY origin, node
)
SELECT *, uncharged_trips * 2.75::DOUBLE AS missed_revenue
FROM ways JOIN routes USING (pickup_loc, dropoff_loc)
WHERE detour_borders IS NULL OR detour_borders > direct_borders
