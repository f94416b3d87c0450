SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS trips, sum(congestion_surcharge) AS revenue,
       count(*) FILTER (NOT leaks AND precipitation > 10) AS discounted_trips,
       coalesce(sum(least(congestion_surcharge, 1)) FILTER (NOT leaks AND precipitation > 10), 0) AS discount_cost,
       revenue - discount_cost AS revenue_after
FROM {trip_facts} LEFT JOIN weather_cache ON date = obs_date
WHERE src_year = 2025 AND after_toll AND touches_zone
GROUP BY month_start
