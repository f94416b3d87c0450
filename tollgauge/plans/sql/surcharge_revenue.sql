SELECT count(*) AS trips, coalesce(sum(congestion_surcharge), 0) AS revenue
FROM {trip_facts}
WHERE src_year = 2025 AND after_toll AND touches_zone
