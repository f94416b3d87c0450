WITH speeds AS (SELECT * FROM {speed_change}),
tips AS (SELECT * FROM {tip_crowding_out}),
rain AS (SELECT * FROM {rain_correlation})
SELECT ghost_count, revenue_2025, q1_pct_change,
       (SELECT pickup_loc FROM {top_leakage} WHERE position = 1) AS worst_leakage_loc,
       (SELECT location_id FROM {top_border_increases} WHERE position = 1) AS top_border_loc,
       (SELECT delta FROM speeds) AS speed_delta, (SELECT pct FROM speeds) AS speed_pct,
       (SELECT correlation FROM tips) AS tip_correlation, (SELECT tips.crowding_out FROM tips) AS crowding_out,
       (SELECT correlation FROM rain) AS rain_correlation, (SELECT verdict FROM rain) AS rain_verdict
FROM {impact_summary}
