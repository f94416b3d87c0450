WITH fit AS (
    SELECT count(precipitation) AS days, nullif(corr(trips, precipitation), 'NaN') AS correlation,
           nullif(regr_slope(trips, precipitation), 'NaN') AS slope,
           regr_avgy(trips, precipitation) - slope * avg(precipitation) AS intercept,
           sqrt(abs(regr_syy(trips, precipitation) / regr_sxx(trips, precipitation) - slope * slope) / (days - 2))
           AS std_err
    FROM {trips_with_weather}
    HAVING days > 10
)
-- Without a slope, r has a density proportional to (1 - r^2)^((days - 4) / 2). The midpoint rule integrates its tails.
SELECT *, round(
    2 * exp(lgamma((days - 1) / 2) - lgamma((days - 2) / 2)) / sqrt(pi()) * (1 - abs(correlation))
      * list_avg([
            pow(1 - pow(1 - (1 - abs(correlation)) * (step + 0.5) / 200000, 2), (days - 4) / 2)
            FOR step IN range(200000)
        ]),
    6
) AS p_value
FROM fit
