WITH cells AS (
    SELECT fleet, src_year, src_month,
           unnest(['trip_distance', 'fare_amount', 'total_amount', 'congestion_surcharge']) AS column_name,
           unnest([trip_distance, fare, total_amount, recorded_surcharge]) AS value
    FROM {all_layouts}
),
profiles AS (
    SELECT fleet, src_year, src_month, column_name, count(*) AS trips, count(*) FILTER (value IS NULL) AS null_count,
           count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, null_count / trips AS null_share
    FROM cells
    GROUP BY fleet, src_year, src_month, column_name
)
SELECT *, lag(null_share) OVER (PARTITION BY fleet, column_name ORDER BY src_year, src_month) AS previous_null_share
FROM profiles
