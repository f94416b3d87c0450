WITH corrected AS (
    SELECT * FROM yellow_trips ANTI JOIN yellow_reissues USING (src_year, src_month)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered_at) FROM {latest_deliveries}
)
SELECT figure, published.value AS published_value, restated.value AS restated_value,
       coalesce(100 * (restated_value - published_value) / nullif(published_value, 0), 0) AS pct_change
FROM {headline_figures} published
JOIN (WITH yellow_trips AS (FROM corrected) FROM {headline_figures}) restated USING (figure)
