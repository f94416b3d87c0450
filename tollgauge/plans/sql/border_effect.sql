WITH counts AS (
    SELECT src_year, dropoff_loc, count(*) AS trips FROM {trip_facts}
    WHERE fleet = 'yellow' AND month(dropoff_time) <= 3
    GROUP BY src_year, dropoff_loc
)
SELECT dropoff_loc AS location_id,
       coalesce(max(trips) FILTER (src_year = 2024), 0) AS count_2024,
       coalesce(max(trips) FILTER (src_year = 2025), 0) AS count_2025,
       count_2025 - count_2024 AS diff, coalesce(100 * diff / nullif(count_2024, 0), 0) AS pct_change
FROM counts
WHERE src_year IN (2024, 2025)
GROUP BY dropoff_loc, CASE WHEN dropoff_loc IS NULL THEN src_year END
