WITH metered AS (SELECT * FROM {trip_facts} WHERE src_year = 2025 AND plausible AND ratecodeid = 1 AND fare > 0),
-- Fit on distance first, then on the part of the minutes that distance does not explain.
by_distance AS (
    SELECT vendor_id, fare,
           regr_intercept(fare, trip_distance) OVER ()
           + regr_slope(fare, trip_distance) OVER () * trip_distance AS fitted,
           minutes - regr_intercept(minutes, trip_distance) OVER ()
                   - regr_slope(minutes, trip_distance) OVER () * trip_distance AS extra_minutes
    FROM metered
),
by_both AS (SELECT *, fitted + regr_slope(fare, extra_minutes) OVER () * extra_minutes AS expected FROM by_distance)
SELECT vendor_id, count(*) AS trips, avg(fare) AS avg_fare, avg(expected) AS avg_expected_fare,
       avg_fare / nullif(avg_expected_fare, 0) AS fare_ratio
FROM by_both
GROUP BY vendor_id
