SELECT fleet, src_year, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare,
       minutes AS duration_min, speed AS speed_mph, impossible_speed, teleporter, stationary, plausible,
       touches_zone, ends_in_zone, enters_zone, after_toll
FROM {trip_facts}
