SELECT src_year, fraud_flag, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY src_year) AS share,
       count(*) FILTER (impossible_speed::INT + teleporter::INT + stationary::INT > 1) AS multi_rule_trips,
       sum(coalesce(fare, 0)) AS fare_sum
FROM {trip_facts}
GROUP BY src_year, fraud_flag
