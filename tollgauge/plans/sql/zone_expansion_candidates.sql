WITH edges(here, there) AS (
    SELECT locationid, neighbour_id FROM zone_borders UNION SELECT neighbour_id, locationid FROM zone_borders
),
candidates AS (
    SELECT DISTINCT here AS location_id FROM edges
    WHERE here NOT IN (SELECT locationid FROM toll_zone) AND there IN (SELECT locationid FROM toll_zone)
),
untolled AS (SELECT * FROM {trip_facts} WHERE src_year = 2025 AND after_toll AND NOT touches_zone),
added AS (
    SELECT location_id, count(fleet) AS added_trips, count(*) FILTER (leaks) AS uncharged_trips,
           uncharged_trips * 2.75::DOUBLE AS added_revenue
    FROM candidates LEFT JOIN untolled ON location_id IN (pickup_loc, dropoff_loc)
    GROUP BY location_id
)
SELECT *, (rank() OVER (ORDER BY added_revenue DESC))::INT AS revenue_rank FROM added
