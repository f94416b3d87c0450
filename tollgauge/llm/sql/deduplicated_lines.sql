WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, content, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines)
    WHERE content <> ''
), windows AS (
    SELECT doc_id, place, content AS one, lead(content, 1) OVER onward AS two, lead(content, 2) OVER onward AS three
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place
    FROM windows
    WHERE three IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY one, two, three ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, number, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS span
    FROM filled
    SEMI JOIN (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM later) USING (doc_id, place)
), removed AS (
    SELECT doc_id, span, unnest(generate_series(min(number), max(number))) AS number FROM covered GROUP BY doc_id, span
)
SELECT doc_id, count(span) AS n_removed_lines, count(DISTINCT span) AS n_spans,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (span IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id
