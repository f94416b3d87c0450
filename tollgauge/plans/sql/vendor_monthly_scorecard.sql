WITH rates AS (
    SELECT vendor_id, src_year, src_month, count(*) AS trips, count(*) FILTER (ghost) AS ghost_count,
           ghost_count / trips AS ghost_rate
    FROM {trip_facts}
    GROUP BY vendor_id, src_year, src_month
)
SELECT rates.*,
       (rank() OVER (PARTITION BY rates.src_year, rates.src_month ORDER BY rates.ghost_rate DESC))::INT AS rate_rank,
       earlier.ghost_rate AS previous_rate
FROM rates LEFT JOIN rates earlier
  ON rates.vendor_id IS NOT DISTINCT FROM earlier.vendor_id
 AND rates.src_year * 12 + rates.src_month = earlier.src_year * 12 + earlier.src_month + 1
