SELECT month(pickup_time)::INT AS month,
       avg(speed) FILTER (ends_in_zone AND src_year = 2024) AS zone_2024,
       avg(speed) FILTER (ends_in_zone AND src_year = 2025) AS zone_2025,
       avg(speed) FILTER (NOT touches_zone AND src_year = 2024) AS control_2024,
       avg(speed) FILTER (NOT touches_zone AND src_year = 2025) AS control_2025,
       (zone_2025 - zone_2024) - (control_2025 - control_2024) AS net_gain
FROM {trip_facts}
WHERE fleet = 'yellow' AND src_year IN (2024, 2025) AND plausible
  AND (ends_in_zone OR (NOT touches_zone AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL))
GROUP BY month
