SELECT date, count(*) AS trips FROM {trip_facts} WHERE src_year = 2025 GROUP BY date ORDER BY date NULLS LAST
