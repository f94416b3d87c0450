SELECT pickup_loc, dropoff_loc, count(*) AS leaked_trips, (sum(count(*)) OVER ())::BIGINT AS all_leaked_trips
FROM {entering_facts}
WHERE leaks
GROUP BY pickup_loc, dropoff_loc
QUALIFY 200 * leaked_trips > all_leaked_trips
