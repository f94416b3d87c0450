SELECT *, nullif(
    regr_intercept(trips, precipitation) OVER () + regr_slope(trips, precipitation) OVER () * precipitation, 'NaN'
) AS fitted
FROM {trips_with_weather}
