WITH kept AS (SELECT * FROM {trip_facts} WHERE touches_zone AND dropoff_time > pickup_time),
events(moment, change) AS (SELECT pickup_time, 1 FROM kept UNION ALL SELECT dropoff_time, -1 FROM kept),
levels AS (SELECT *, (sum(change) OVER (ORDER BY moment))::BIGINT AS under_way FROM events)
SELECT moment::DATE AS date, count(*) AS pickups, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE change = 1
GROUP BY date
