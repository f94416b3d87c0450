WITH split AS (
    SELECT line_id, file_name,
           [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')] AS fields
    FROM export_lines
    WHERE line_text NOT IN (
        '', 'pickup_time,dropoff_time,pickup_loc,dropoff_loc,trip_distance,fare,total_amount,congestion_surcharge'
    )
),
checked AS (
    SELECT line_id, file_name, CASE WHEN len(fields) = 8 AND list_bool_and([
        field = '' OR CASE
            WHEN place <= 2 THEN regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                                 AND coalesce(year(TRY_CAST(field AS TIMESTAMP)) > 0, false)
            WHEN place <= 4 THEN regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(field, '-?\d+(\.\d+)?')
        END FOR field, place IN fields
    ]) THEN [nullif(field, '') FOR field IN fields] END AS kept
    FROM split
)
SELECT line_id, file_name, CASE WHEN kept IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       kept[1]::TIMESTAMP AS pickup_time, kept[2]::TIMESTAMP AS dropoff_time,
       kept[3]::BIGINT AS pickup_loc, kept[4]::BIGINT AS dropoff_loc,
       kept[5]::DOUBLE AS trip_distance, kept[6]::DOUBLE AS fare, kept[7]::DOUBLE AS total_amount,
       CASE WHEN kept IS NOT NULL THEN coalesce(kept[8]::DOUBLE, 0) END AS congestion_surcharge
FROM checked
