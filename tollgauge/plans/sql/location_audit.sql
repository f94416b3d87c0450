WITH findings AS (
    SELECT pickup_loc, count(fleet) AS trips, count(*) FILTER (ghost) AS ghost_count,
           coalesce(sum(congestion_surcharge) FILTER (after_toll AND touches_zone), 0) AS revenue,
           count(*) FILTER (after_toll AND enters_zone) AS entering_trips,
           count(*) FILTER (after_toll AND enters_zone AND leaks) AS leaked_trips
    FROM (
        SELECT * FROM {trip_facts} WHERE src_year = 2025
        UNION ALL BY NAME
        SELECT locationid AS pickup_loc FROM zone_lookup
    )
    GROUP BY pickup_loc
)
SELECT pickup_loc, nullif(borough, '') AS borough, nullif(zone_name, '') AS zone_name, trips, ghost_count, revenue,
       entering_trips, leaked_trips, position AS alert_position
FROM findings
LEFT JOIN (SELECT pickup_loc, position FROM {leakage_alert}) USING (pickup_loc)
LEFT JOIN zone_lookup ON pickup_loc = locationid
