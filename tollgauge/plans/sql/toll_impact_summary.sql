SELECT * FROM {impact_summary}
