SELECT CASE grouping(fleet, src_month, borough) WHEN 0 THEN 'borough' WHEN 1 THEN 'month' WHEN 3 THEN 'fleet'
            ELSE 'total' END AS level,
       fleet, src_month, borough, count(*) AS trips, coalesce(sum(congestion_surcharge), 0) AS revenue
FROM {trip_facts} LEFT JOIN zone_lookup ON pickup_loc = locationid
WHERE src_year = 2025 AND after_toll AND touches_zone
GROUP BY ROLLUP (fleet, src_month, borough)
