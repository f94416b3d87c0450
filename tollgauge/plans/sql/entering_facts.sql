-- The trips of the 2025 files that entered the zone under the toll.
SELECT * FROM {trip_facts} WHERE src_year = 2025 AND after_toll AND enters_zone
