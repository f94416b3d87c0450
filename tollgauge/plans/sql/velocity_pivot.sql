SELECT *
FROM (
    SELECT src_year, dayofweek(pickup_time)::INT AS dow, strftime(pickup_time, '%a') AS day_name,
           strftime(pickup_time, 'h%H') AS hour, speed
    FROM {speed_facts}
)
PIVOT (avg(speed) FOR hour IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
))
