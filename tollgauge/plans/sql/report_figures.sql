WITH summary AS (SELECT * FROM {impact_summary}),
fit AS (SELECT * FROM {rain_regression})
SELECT 'summary' AS section, 1 AS position, 'revenue_2025' AS label, revenue_2025 AS value FROM summary
UNION ALL SELECT 'summary', 2, 'ghost_count', ghost_count FROM summary
UNION ALL SELECT 'summary', 3, 'q1_pct_change', q1_pct_change FROM summary
UNION ALL SELECT 'vendors', position, vendor_id::VARCHAR, ghost_count FROM {top_ghost_vendors}
UNION ALL SELECT 'elasticity', 1, 'Correlation', correlation FROM fit
UNION ALL SELECT 'elasticity', 2, 'Slope', slope FROM fit
