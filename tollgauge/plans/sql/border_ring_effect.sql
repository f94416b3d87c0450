WITH RECURSIVE edges(here, there) AS (
    SELECT locationid, neighbour_id FROM zone_borders UNION SELECT neighbour_id, locationid FROM zone_borders
),
walks(locationid, hops) AS (
    SELECT locationid, 0 FROM toll_zone
    UNION
    SELECT there, hops + 1 FROM walks JOIN edges ON locationid = here
    WHERE hops < (SELECT count(DISTINCT here) FROM edges)
),
listed AS (
    SELECT locationid AS location_id, zone_name, ring,
           coalesce(count_2024, 0) AS count_2024, coalesce(count_2025, 0) AS count_2025,
           coalesce(pct_change, 0) AS pct_change
    FROM zone_lookup
    LEFT JOIN (SELECT locationid, min(hops) AS ring FROM walks GROUP BY locationid) USING (locationid)
    LEFT JOIN {border_effect} border ON locationid = border.location_id
)
SELECT *, coalesce(100 * sum(count_2025 - count_2024) OVER same_ring / nullif(sum(count_2024) OVER same_ring, 0), 0)
          AS ring_pct_change
FROM listed
WINDOW same_ring AS (PARTITION BY ring)
