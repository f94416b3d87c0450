WITH months AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, count(*) AS days,
           round(sum(precipitation::DECIMAL(30, 9)), 1)::DOUBLE AS precipitation_mm,
           avg(trips) FILTER (precipitation > 0) AS wet_day_trips,
           avg(trips) FILTER (precipitation <= 0) AS dry_day_trips
    FROM weather_cache LEFT JOIN {daily_trips} ON obs_date = date
    WHERE precipitation IS NOT NULL
    GROUP BY month_start
)
SELECT month_start, days, precipitation_mm, (rank() OVER (ORDER BY precipitation_mm DESC))::INT AS wet_rank,
       wet_day_trips, dry_day_trips
FROM months
