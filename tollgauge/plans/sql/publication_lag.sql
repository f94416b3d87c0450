WITH lags AS (
    SELECT fleet, date_diff('month', date, make_date(src_year, src_month, 1)) AS months_late FROM {trip_facts}
)
SELECT DISTINCT fleet, months_late, count(*) OVER (PARTITION BY fleet, months_late) AS trips,
       cume_dist() OVER (PARTITION BY fleet ORDER BY months_late NULLS LAST) AS known_share
FROM lags
