WITH december AS (SELECT date, actual_trips FROM {imputation_backtest}),
donors AS (SELECT date, unnest([2, 1]) AS years, unnest([0.3, 0.7])::DOUBLE AS weight FROM december),
earlier AS (
    SELECT date AS source, count(*) AS trips FROM {trip_facts}
    WHERE fleet = 'yellow' AND year(date) = src_year AND month(date) = src_month
    GROUP BY date
),
sources AS (
    SELECT 'same_date' AS method, date, weight, trips FROM donors JOIN earlier ON source + to_years(years) = date
    UNION ALL
    SELECT 'same_weekday', date, weight, trips FROM donors JOIN earlier ON source + 364 * years = date
    UNION ALL
    SELECT 'last_four_weeks', date, 1, trips FROM december JOIN earlier ON dayofweek(source) = dayofweek(date)
    WHERE source BETWEEN '2025-11-03' AND '2025-11-30'
),
days AS (
    SELECT method, actual_trips AS actual, coalesce(sum(weight * trips) / sum(weight), 0) AS expected
    FROM (SELECT *, unnest(['same_date', 'same_weekday', 'last_four_weeks']) AS method FROM december)
    LEFT JOIN sources USING (method, date)
    GROUP BY method, date, actual_trips
)
SELECT method, sum(expected) AS expected_trips, sum(actual)::BIGINT AS actual_trips,
       sum(expected) / nullif(sum(actual), 0) AS ratio, avg(abs(expected - actual)) AS mean_daily_error
FROM days
GROUP BY method
