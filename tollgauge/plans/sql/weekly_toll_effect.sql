WITH measured AS (
    SELECT pickup_loc, dropoff_loc, ends_in_zone, ln(speed) AS log_speed,
           floor((date - DATE '2025-01-05') / 7)::INT AS week
    FROM {trip_facts}
    WHERE fleet = 'yellow' AND src_year >= 2024 AND plausible
      AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL AND (ends_in_zone OR NOT touches_zone)
      AND year(date) IN (2024, 2025)
),
gains AS (
    SELECT week, ends_in_zone, log_speed - avg(log_speed) FILTER (week < 0) OVER other_weeks AS gain
    FROM measured
    WINDOW other_weeks AS (
        PARTITION BY pickup_loc, dropoff_loc ORDER BY week
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
),
weeks AS (
    SELECT week, DATE '2025-01-05' + 7 * week AS week_start,
           count(*) FILTER (ends_in_zone) AS zone_trips, count(*) FILTER (NOT ends_in_zone) AS control_trips,
           100 * (exp(avg(gain) FILTER (ends_in_zone) - avg(gain) FILTER (NOT ends_in_zone)) - 1) AS pct_gain
    FROM gains
    WHERE gain IS NOT NULL
    GROUP BY week
)
SELECT *, abs(pct_gain) > 2 * sqrt(avg(pct_gain * pct_gain) FILTER (week < 0) OVER ()) AS stands_out
FROM weeks
