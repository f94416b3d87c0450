WITH charged AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_loc, dropoff_loc) AS route_trips,
           row_number() OVER (PARTITION BY pickup_loc, dropoff_loc ORDER BY fare) AS place
    FROM {trip_facts}
    WHERE fare > 0 AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL
)
SELECT fleet, vendor_id, pickup_time, pickup_loc, dropoff_loc, fare,
       max(fare) FILTER (place = ceil(route_trips / 2)) OVER (PARTITION BY pickup_loc, dropoff_loc) AS median_fare,
       route_trips
FROM charged
QUALIFY route_trips > 10 AND fare > 2 * median_fare
