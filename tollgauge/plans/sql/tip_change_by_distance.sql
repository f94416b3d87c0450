SELECT fleet,
       CASE WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'unknown' WHEN trip_distance <= 1 THEN 'short'
            WHEN trip_distance <= 3 THEN 'medium' WHEN trip_distance < 5 THEN 'between' ELSE 'long' END AS band,
       count(*) FILTER (src_year = 2024) AS trips_2024, count(*) FILTER (src_year = 2025) AS trips_2025,
       100 * avg(tip_share) FILTER (src_year = 2024) AS tip_pct_2024,
       100 * avg(tip_share) FILTER (src_year = 2025) AS tip_pct_2025,
       tip_pct_2025 - tip_pct_2024 AS change_points
FROM {trip_facts}
WHERE src_year IN (2024, 2025)
GROUP BY fleet, band
