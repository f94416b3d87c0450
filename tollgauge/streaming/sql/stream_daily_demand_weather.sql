SELECT date, count(*) FILTER (fleet = 'yellow') AS yellow_count, count(*) FILTER (fleet = 'green') AS green_count,
       count(*) AS trips, precipitation
FROM {trip_facts} LEFT JOIN weather_cache ON date = obs_date
WHERE src_year = 2025
GROUP BY date, precipitation
