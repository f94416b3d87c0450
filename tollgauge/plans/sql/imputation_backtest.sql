WITH pickups AS (
    SELECT src_year, day(tpep_pickup_datetime) AS day
    FROM (
        SELECT * FROM yellow_trips WHERE src_year IN (2023, 2024)
        UNION ALL BY NAME
        SELECT * FROM {latest_deliveries} WHERE src_year = 2025
    )
    WHERE src_month = 12 AND month(tpep_pickup_datetime) = 12 AND year(tpep_pickup_datetime) = src_year
),
counts AS (
    SELECT make_date(2025, 12, day) AS date, count(*) FILTER (src_year = 2023) AS donor_2023,
           count(*) FILTER (src_year = 2024) AS donor_2024, count(*) FILTER (src_year = 2025) AS actual_trips
    FROM range(1, 32) calendar(day) LEFT JOIN pickups USING (day)
    GROUP BY day
)
SELECT date, donor_2023, donor_2024,
       0.3::DOUBLE * donor_2023 + 0.7::DOUBLE * donor_2024 AS expected_trips, actual_trips,
       expected_trips / nullif(actual_trips, 0) AS ratio
FROM counts
