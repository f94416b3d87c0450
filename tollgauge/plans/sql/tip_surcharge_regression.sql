-- Covariances of fare (f), distance (d), surcharge (s) and tip (t), solved by Cramer's rule.
WITH kept(fleet, src_year, f, d, s, t) AS (
    SELECT fleet, src_year, fare, trip_distance, congestion_surcharge, tip_amount FROM {trip_facts}
    WHERE src_year IN (2024, 2025) AND plausible AND payment_type = 1 AND fare > 0 AND tip_amount IS NOT NULL
),
moments AS (
    SELECT fleet, src_year, count(*) AS trips, avg(f) AS mean_f, avg(d) AS mean_d, avg(s) AS mean_s, avg(t) AS mean_t,
           var_pop(f) AS ff, var_pop(d) AS dd, var_pop(s) AS ss, var_pop(t) AS tt,
           covar_pop(f, d) AS fd, covar_pop(f, s) AS fs, covar_pop(d, s) AS ds,
           covar_pop(f, t) AS ft, covar_pop(d, t) AS dt, covar_pop(s, t) AS st
    FROM kept
    GROUP BY fleet, src_year
    HAVING trips > 10
),
solved AS (
    SELECT *, ff * (dd * ss - ds * ds) - fd * (fd * ss - ds * fs) + fs * (fd * ds - dd * fs) AS determinant,
           CASE WHEN determinant > 1e-12 THEN determinant END AS divisor,
           (ft * (dd * ss - ds * ds) - fd * (dt * ss - ds * st) + fs * (dt * ds - dd * st)) / divisor AS fare_coef,
           (ff * (dt * ss - ds * st) - ft * (fd * ss - ds * fs) + fs * (fd * st - dt * fs)) / divisor AS distance_coef,
           (ff * (dd * st - dt * ds) - fd * (fd * st - dt * fs) + ft * (fd * ds - dd * fs)) / divisor AS surcharge_coef
    FROM moments
)
SELECT fleet, src_year, trips,
       mean_t - fare_coef * mean_f - distance_coef * mean_d - surcharge_coef * mean_s AS intercept,
       fare_coef, distance_coef, surcharge_coef,
       (fare_coef * ft + distance_coef * dt + surcharge_coef * st) / nullif(tt, 0) AS r_squared
FROM solved
