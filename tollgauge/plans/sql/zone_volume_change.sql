WITH dropoffs AS (
    SELECT unnest([fleet, 'all']) AS fleet, src_year FROM {trip_facts}
    WHERE ends_in_zone AND year(dropoff_time) = src_year AND month(dropoff_time) <= 3
)
SELECT fleet, count(*) FILTER (src_year = 2024) AS q1_2024_vol, count(*) FILTER (src_year = 2025) AS q1_2025_vol,
       coalesce(100 * (q1_2025_vol - q1_2024_vol) / nullif(q1_2024_vol, 0), 0) AS q1_pct_change
FROM unnest(['yellow', 'green', 'all']) fleets(fleet) LEFT JOIN dropoffs USING (fleet)
GROUP BY fleet
