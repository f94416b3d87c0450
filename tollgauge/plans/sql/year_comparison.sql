SELECT src_year, count(*) AS trips, count(*) FILTER (ghost) / trips AS ghost_rate,
       avg(speed) FILTER (plausible) AS avg_speed, 100 * avg(tip_share) AS avg_tip_pct,
       avg(congestion_surcharge) FILTER (touches_zone) AS surcharge_per_zone_trip
FROM {trip_facts}
GROUP BY src_year
