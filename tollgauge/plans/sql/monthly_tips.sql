SELECT month(pickup_time)::INT AS month, avg(congestion_surcharge) AS avg_surcharge, 100 * avg(tip_share) AS avg_tip_pct
FROM {trip_facts}
WHERE src_year = 2025
GROUP BY month
ORDER BY month NULLS LAST
