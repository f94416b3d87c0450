SELECT fleet, src_year, src_month, count(*) AS trips,
       count(*) FILTER (pickup_time < make_date(src_year, src_month, 1)) AS early_rows,
       count(*) FILTER (pickup_time >= make_date(src_year, src_month, 1) + INTERVAL 1 MONTH) AS future_rows,
       count(*) FILTER (pickup_time IS NULL) AS undated_rows,
       sum(coalesce(fare, 0)) AS fare_sum, sum(coalesce(recorded_surcharge, 0)) AS surcharge_sum
FROM {all_layouts}
GROUP BY fleet, src_year, src_month
