SELECT (row_number() OVER (ORDER BY pct_change DESC, location_id NULLS LAST))::INT AS position, * EXCLUDE (diff)
FROM {border_effect}
WHERE count_2024 > 100
QUALIFY position <= 15
