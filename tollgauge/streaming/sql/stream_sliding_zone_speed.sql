WITH placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, dropoff_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, speed
    FROM {trip_facts}
    WHERE fleet = 'yellow' AND plausible AND ends_in_zone
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips, avg(speed) AS avg_speed
FROM placed
GROUP BY window_start
