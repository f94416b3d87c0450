WITH RECURSIVE rates AS (
    SELECT pickup_loc, count(*) AS entering, count(*) FILTER (leaks) AS leaked FROM {entering_facts} GROUP BY pickup_loc
),
hot AS (SELECT * FROM rates QUALIFY entering > 100 AND leaked * sum(entering) OVER () > entering * sum(leaked) OVER ()),
edges(here, there) AS (
    SELECT locationid, neighbour_id FROM zone_borders UNION SELECT neighbour_id, locationid FROM zone_borders
),
reach(pickup_loc, other) AS (
    SELECT pickup_loc, pickup_loc FROM hot
    UNION
    SELECT pickup_loc, there FROM reach JOIN edges ON other = here WHERE there IN (SELECT pickup_loc FROM hot)
)
SELECT own.pickup_loc, any_value(own.leaked / own.entering) AS leakage_rate, min(other) AS cluster_id,
       count(*) AS cluster_size, sum(member.leaked)::BIGINT AS cluster_leaked_trips
FROM hot own JOIN reach USING (pickup_loc) JOIN hot member ON member.pickup_loc = other
GROUP BY own.pickup_loc
