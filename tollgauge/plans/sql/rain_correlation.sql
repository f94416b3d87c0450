SELECT count(precipitation) AS days, nullif(corr(trips, precipitation), 'NaN') AS correlation,
       CASE WHEN abs(correlation) < 0.3 THEN 'inelastic' WHEN abs(correlation) >= 0.3 THEN 'elastic' END AS verdict
FROM {trips_with_weather}
