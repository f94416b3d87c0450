WITH merged AS (SELECT * FROM {weather_cache_upsert} WHERE year(date) = 2025 AND precipitation IS NOT NULL),
weather AS (
    SELECT 'merged' AS weather_source, * FROM merged
    UNION ALL
    SELECT 'fetched', * FROM merged WHERE payload_id IS NOT NULL
),
used AS (SELECT * FROM weather JOIN {daily_trips} USING (date))
SELECT weather_source,
       (SELECT count(*) FROM {daily_trips}) AS daily_rows, (SELECT count(*) FROM {monthly_tips}) AS tip_rows,
       count(date) AS days, coalesce(sum(precipitation), 0) AS precipitation_mm,
       CASE WHEN count(date) > 10 THEN nullif(corr(trips, precipitation), 'NaN') END AS correlation,
       CASE WHEN count(date) > 10 THEN nullif(regr_slope(trips, precipitation), 'NaN') END AS slope
FROM (VALUES ('none'), ('fetched'), ('merged')) sources(weather_source) LEFT JOIN used USING (weather_source)
GROUP BY weather_source
