SELECT date, trips, precipitation FROM {daily_trips} JOIN weather_cache ON date = obs_date
