WITH members AS (
    SELECT unnest(['all', CASE WHEN ghost THEN 'ghost' ELSE 'clean' END]) AS population, *
    FROM {trip_facts}
    WHERE src_year = 2025 AND after_toll
)
SELECT population, count(fleet) AS trips,
       coalesce(sum(congestion_surcharge) FILTER (touches_zone), 0) AS revenue,
       count(*) FILTER (enters_zone) AS entering_trips,
       avg(leaks::INT) FILTER (enters_zone) AS leakage_rate
FROM unnest(['all', 'ghost', 'clean']) populations(population) LEFT JOIN members USING (population)
GROUP BY population
