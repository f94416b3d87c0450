WITH bills AS (
    SELECT *, CASE fleet WHEN 'green' THEN 2.75 ELSE 2.5 END::DOUBLE AS toll,
           round(total_amount - fare - coalesce(other_charges, 0), 2) AS billed,
           touches_zone AND leaks AND billed >= toll AS unrecorded,
           NOT leaks AND billed <= 0 AS unbilled,
           NOT leaks AND NOT pickup_in_zone AND NOT dropoff_in_zone AS unowed
    FROM {trip_facts}
    WHERE src_year = 2025 AND after_toll AND fare > 0 AND total_amount IS NOT NULL
)
SELECT fleet, vendor_id, count(*) AS trips,
       count(*) FILTER (unrecorded) AS unrecorded_trips,
       coalesce(sum(toll) FILTER (unrecorded), 0) AS unrecorded_dollars,
       count(*) FILTER (unbilled) AS unbilled_trips,
       coalesce(sum(congestion_surcharge) FILTER (unbilled), 0) AS unbilled_dollars,
       count(*) FILTER (unowed) AS unowed_trips,
       coalesce(sum(congestion_surcharge) FILTER (unowed), 0) AS unowed_dollars
FROM bills
GROUP BY fleet, vendor_id
