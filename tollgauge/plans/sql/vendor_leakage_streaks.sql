WITH bad_days AS (
    SELECT vendor_id, date, count(*) AS entering, count(*) FILTER (leaks) AS leaked
    FROM {entering_facts}
    GROUP BY vendor_id, date
    HAVING 2 * leaked > entering
),
starts AS (
    SELECT *, lag(date) OVER (PARTITION BY vendor_id ORDER BY date) IS DISTINCT FROM date - 1 AS begins FROM bad_days
),
runs AS (SELECT *, max(date) FILTER (begins) OVER (PARTITION BY vendor_id ORDER BY date) AS first_date FROM starts)
SELECT vendor_id, first_date, max(date) AS last_date, count(*)::INT AS days,
       sum(entering)::BIGINT AS entering_trips, sum(leaked)::BIGINT AS leaked_trips
FROM runs
GROUP BY vendor_id, first_date
HAVING days >= 2
