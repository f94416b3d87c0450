-- The first-quarter yellow trips into the zone on which speed is measured.
SELECT * FROM {trip_facts}
WHERE fleet = 'yellow' AND src_year IN (2024, 2025) AND month(pickup_time) <= 3 AND ends_in_zone AND plausible
