SELECT (row_number() OVER (ORDER BY ghost_count DESC, vendor_id NULLS LAST))::INT AS position, *
FROM {ghosts_by_vendor}
QUALIFY position <= 5
