WITH yearly AS (
    SELECT fleet, borough, src_year, sum(fare) AS fares, sum(tip_amount) AS tips
    FROM {trip_facts} LEFT JOIN zone_lookup ON pickup_loc = locationid
    WHERE payment_type = 1 AND fare > 0 AND tip_amount IS NOT NULL
    GROUP BY ALL
)
SELECT later.fleet, later.borough,
       earlier.tips / earlier.fares AS tip_rate_2024, later.tips / later.fares AS tip_rate_2025,
       later.fares AS fares_2025, later.tips AS tips_2025, fares_2025 * tip_rate_2024 - tips_2025 AS tip_loss
FROM yearly earlier
JOIN yearly later ON earlier.fleet = later.fleet AND earlier.borough IS NOT DISTINCT FROM later.borough
WHERE earlier.src_year = 2024 AND later.src_year = 2025
