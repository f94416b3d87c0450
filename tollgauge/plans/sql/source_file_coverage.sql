WITH months AS (
    SELECT unnest(['yellow', 'green']) AS fleet, year(first_day)::INT AS src_year, month(first_day)::INT AS src_month,
           first_day BETWEEN '2023-12-01' AND '2025-11-01' AS for_analysis, month(first_day) <= 11 AS for_unification
    FROM range(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) calendar(first_day)
),
expected AS (
    SELECT *, printf('%d/%s/%s_tripdata_%d-%02d.parquet', src_year, fleet, fleet, src_year, src_month) AS file_path
    FROM months
),
counts AS (SELECT fleet, src_year, src_month, count(*) AS trips FROM {all_layouts} GROUP BY ALL)
SELECT fleet, src_year, src_month, file_path, for_analysis, for_unification, size_bytes,
       CASE WHEN size_bytes > 1024 THEN 'ok' WHEN size_bytes <= 1024 THEN 'undersized' ELSE 'missing' END AS status,
       coalesce(trips, 0) AS trips
FROM expected LEFT JOIN landing_files USING (file_path) LEFT JOIN counts USING (fleet, src_year, src_month)
