-- The five headline figures, one to a row.
SELECT unnest(['trips_2025', 'ghost_count', 'revenue_2025', 'q1_2024_vol', 'q1_2025_vol']) AS figure,
       unnest([(SELECT count(*) FROM {all_trips_view}), ghost_count, revenue_2025, q1_2024_vol, q1_2025_vol]) AS value
FROM {impact_summary}
