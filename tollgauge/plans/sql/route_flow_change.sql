WITH routes AS (
    SELECT pickup_loc, dropoff_loc,
           CASE WHEN pickup_in_zone AND dropoff_in_zone THEN 'within' WHEN dropoff_in_zone THEN 'enters'
                WHEN pickup_in_zone THEN 'leaves' ELSE 'outside' END AS crossing,
           count(*) FILTER (src_year = 2024) AS count_2024, count(*) FILTER (src_year = 2025) AS count_2025
    FROM {trip_facts}
    WHERE src_year IN (2024, 2025) AND month(dropoff_time) <= 3 AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(100 * (count_2025 - count_2024) / nullif(count_2024, 0), 0) AS pct_change,
       count_2024 / nullif(sum(count_2024) OVER (PARTITION BY pickup_loc), 0) AS share_2024,
       count_2025 / nullif(sum(count_2025) OVER (PARTITION BY pickup_loc), 0) AS share_2025
FROM routes
