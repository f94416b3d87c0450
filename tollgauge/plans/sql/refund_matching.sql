WITH numbered AS (
    SELECT *, (fleet, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc, abs(fare))::VARCHAR AS trip,
           row_number() OVER (
               PARTITION BY fleet, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc, fare
           ) AS copy
    FROM {trip_facts}
),
refunds AS (
    SELECT refund.*, charge.fare IS NOT NULL AS has_charge
    FROM numbered refund LEFT JOIN (SELECT * FROM numbered WHERE fare > 0) charge USING (trip, copy)
    WHERE refund.fare < 0
)
SELECT fleet, vendor_id, count(*) AS refunds, count(*) FILTER (has_charge) AS matched,
       count(*) FILTER (NOT has_charge) AS unmatched, coalesce(sum(fare) FILTER (NOT has_charge), 0) AS unmatched_fare,
       sum(congestion_surcharge) AS refunded_surcharge
FROM refunds
GROUP BY fleet, vendor_id
