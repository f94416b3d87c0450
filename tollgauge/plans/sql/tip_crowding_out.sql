SELECT count(avg_tip_pct) AS months, nullif(corr(avg_surcharge, avg_tip_pct), 'NaN') AS correlation,
       correlation < -0.3 AS crowding_out
FROM {monthly_tips}
