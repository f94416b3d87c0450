WITH audited AS (SELECT * FROM {trip_facts} WHERE src_year = 2025),
limits AS (
    SELECT speed_limit, unnest([10, 20, 50]) AS fare_limit FROM unnest([45, 55, 65, 80, 100]) speeds(speed_limit)
),
counts AS (
    SELECT speed_limit, fare_limit,
           (SELECT count(*) FROM audited
            WHERE trip_distance / (greatest(minutes::DOUBLE, 0.1) / 60) > speed_limit
               OR (minutes < 1 AND fare > fare_limit) OR stationary) AS ghost_count
    FROM limits
)
SELECT *, ghost_count / (SELECT nullif(count(*), 0) FROM audited) AS ghost_rate FROM counts
