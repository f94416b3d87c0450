WITH parsed AS (
    SELECT payload_id, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM weather_payloads
),
arrays AS (
    SELECT payload_id, document ->> '$.daily.time[*]' AS days, document ->> '$.daily.precipitation_sum[*]' AS amounts,
           json_type(document, '$.daily.precipitation_sum[*]') AS kinds
    FROM parsed
    WHERE json_type(document, '$.daily.time') = 'ARRAY' AND json_type(document, '$.daily.precipitation_sum') = 'ARRAY'
),
usable AS MATERIALIZED (
    SELECT * FROM arrays
    WHERE len(days) = len(amounts)
      AND len(days) = len([
          day FOR day IN days IF regexp_full_match(day, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(day AS DATE)) > 0
      ])
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], kinds)
)
SELECT payload_id, unnest(range(len(days)))::INT AS position, 'ok' AS status,
       unnest(days)::DATE AS date, unnest(amounts)::DOUBLE AS precipitation
FROM usable
UNION ALL
SELECT payload_id, -1, 'rejected', NULL, NULL FROM weather_payloads ANTI JOIN usable USING (payload_id)
