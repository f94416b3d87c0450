WITH matched AS (
    SELECT *, avg(minutes) FILTER (src_year = 2024)
              OVER (PARTITION BY pickup_loc, dropoff_loc, hour(pickup_time)) AS usual
    FROM {speed_facts}
    WHERE pickup_loc IS NOT NULL
    QUALIFY src_year = 2025 AND usual IS NOT NULL
)
SELECT dropoff_loc, count(DISTINCT (pickup_loc, hour(pickup_time))) AS matched_cells, count(*) AS trips_2025,
       sum(minutes)::BIGINT AS actual_minutes, sum(usual) AS baseline_minutes,
       actual_minutes / baseline_minutes AS time_ratio
FROM matched
GROUP BY dropoff_loc
