SELECT pickup_loc, count(*) AS total_trips, count(*) FILTER (NOT leaks) AS compliant_trips,
       compliant_trips / total_trips AS compliance_rate, 1 - compliance_rate AS leakage_rate
FROM {entering_facts}
GROUP BY pickup_loc
HAVING total_trips > 100
