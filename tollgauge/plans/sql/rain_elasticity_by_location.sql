WITH days AS (SELECT date, precipitation FROM {trips_with_weather} WHERE precipitation IS NOT NULL),
counts AS (
    SELECT pickup_loc, date, count(*) AS pickups FROM {trip_facts} JOIN days USING (date)
    WHERE src_year = 2025 AND pickup_loc IS NOT NULL
    GROUP BY ALL
),
calendar AS (SELECT *, unnest((SELECT list(DISTINCT pickup_loc) FROM counts)) AS pickup_loc FROM days),
series AS (SELECT calendar.*, coalesce(pickups, 0) AS demand FROM calendar LEFT JOIN counts USING (pickup_loc, date))
SELECT pickup_loc, sum(demand)::BIGINT AS trips, nullif(regr_slope(demand, precipitation), 'NaN') AS slope,
       avg(demand) - slope * avg(precipitation) AS intercept, nullif(corr(demand, precipitation), 'NaN') AS correlation,
       CASE WHEN abs(correlation) < 0.3 THEN 'inelastic' WHEN abs(correlation) >= 0.3 THEN 'elastic' END AS verdict
FROM series
GROUP BY pickup_loc
HAVING count(*) > 10
