SELECT (SELECT revenue FROM {surcharge_revenue}) AS revenue_2025, q1_2024_vol, q1_2025_vol, q1_pct_change,
       (SELECT count(*) FROM {ghost_trip_audit}) AS ghost_count,
       (SELECT coalesce(list(struct_pack(vendor_id, vendors.ghost_count) ORDER BY position), [])
        FROM {top_ghost_vendors} vendors) AS suspicious_vendors
FROM {zone_volume_change}
WHERE fleet = 'all'
