WITH fetched AS (
    SELECT date, precipitation, payload_id FROM {weather_payload_ingest} JOIN weather_payloads USING (payload_id)
    WHERE precipitation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
)
SELECT coalesce(date, obs_date) AS date,
       coalesce(fetched.precipitation, cached.precipitation) AS precipitation, payload_id,
       CASE WHEN obs_date IS NULL THEN 'inserted'
            WHEN payload_id IS NOT NULL AND fetched.precipitation IS DISTINCT FROM cached.precipitation THEN 'updated'
            ELSE 'kept' END AS action
FROM weather_cache cached FULL JOIN fetched ON obs_date = date
