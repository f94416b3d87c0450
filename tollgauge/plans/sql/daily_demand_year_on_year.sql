WITH counts AS (
    SELECT pickup_loc, date AS day, count(*) AS pickups FROM {trip_facts}
    WHERE pickup_loc IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT pickup_loc, DATE '2025-01-01' + unnest(range(365))::INT AS date FROM (SELECT DISTINCT pickup_loc FROM counts)
),
looks AS (SELECT *, unnest(range(7) || range(364, 371))::INT AS back FROM calendar)
SELECT looks.pickup_loc, date,
       coalesce(sum(pickups) FILTER (back = 0), 0)::BIGINT AS trips,
       coalesce(sum(pickups) FILTER (back < 7), 0)::BIGINT AS week_trips,
       coalesce(sum(pickups) FILTER (back >= 364), 0)::BIGINT AS baseline_week_trips,
       coalesce(100 * (week_trips - baseline_week_trips) / nullif(baseline_week_trips, 0), 0) AS pct_change
FROM looks LEFT JOIN counts ON looks.pickup_loc = counts.pickup_loc AND day = date - back
GROUP BY looks.pickup_loc, date
