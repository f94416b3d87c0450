SELECT src_year, dayofweek(pickup_time)::INT AS dow, hour(pickup_time)::INT AS hour, count(*) AS trips,
       avg(speed) AS avg_speed
FROM {speed_facts}
GROUP BY ALL
