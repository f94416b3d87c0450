SELECT fleet, src_year, src_month,
       CASE WHEN pickup_time IS NULL OR dropoff_time IS NULL THEN 'missing_time'
            WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unknown_location'
            WHEN trip_distance + fare + total_amount IS NULL THEN 'missing_value'
            WHEN least(trip_distance, fare, total_amount) < 0 THEN 'negative_value'
            WHEN dropoff_time < pickup_time THEN 'time_reversed'
            WHEN year(pickup_time) != src_year OR month(pickup_time) != src_month THEN 'outside_month'
            ELSE 'valid' END AS outcome,
       count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY fleet, src_year, src_month) AS share
FROM {trip_facts}
LEFT JOIN zone_lookup origin ON pickup_loc = origin.locationid
LEFT JOIN zone_lookup destination ON dropoff_loc = destination.locationid
GROUP BY fleet, src_year, src_month, outcome
