-- Listing lines the reader rejects, with the reason.
WITH t AS (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt
    FROM listing_lines
),
p AS (
    SELECT *,
           regexp_full_match(txt, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well_formed,
           list_transform(regexp_extract_all(',' || txt, ',((?:"(?:[^"]|"")*"|[^,"][^,]*|))', 1),
                          lambda x: CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '^"(.*)"$', 1), '""', '"') ELSE x END) AS f,
           regexp_extract(txt, '^("(?:[^"]|"")*"|[^,]*)', 1) AS first_raw
    FROM t
),
r AS (
    SELECT *,
           (CASE WHEN starts_with(first_raw, '"') THEN replace(regexp_extract(first_raw, '^"(.*)"$', 1), '""', '"') ELSE first_raw END) = 'ticker' AS is_header
    FROM p
),
c AS (
    SELECT *,
           CASE WHEN is_header THEN NULL
                WHEN NOT well_formed THEN 'quote'
                WHEN len(f) <> 5 THEN 'field_count' END AS reason
    FROM r
)
SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL
