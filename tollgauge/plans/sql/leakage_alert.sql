SELECT position, pickup_loc, borough, zone_name, total_trips, total_trips - compliant_trips AS leaked_trips,
       leaked_trips / total_trips AS leakage_rate
FROM {top_leakage} LEFT JOIN zone_lookup ON pickup_loc = locationid
WHERE position <= 5
