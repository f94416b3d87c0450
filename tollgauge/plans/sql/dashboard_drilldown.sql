SELECT src_year, fleet, date, pickup_loc, count(*) AS trips, count(*) FILTER (ghost) AS ghost_count,
       sum(congestion_surcharge) AS surcharge_sum,
       coalesce(sum(congestion_surcharge) FILTER (after_toll AND touches_zone), 0) AS revenue,
       count(*) FILTER (after_toll AND enters_zone) AS entering_trips,
       count(*) FILTER (after_toll AND enters_zone AND leaks) AS leaked_trips,
       count(*) FILTER (plausible AND ends_in_zone) AS speed_trips,
       coalesce(sum(speed) FILTER (plausible AND ends_in_zone), 0) AS speed_sum,
       count(tip_share) AS tip_trips, coalesce(sum(tip_share), 0) AS tip_ratio_sum
FROM {trip_facts}
GROUP BY src_year, fleet, date, pickup_loc
