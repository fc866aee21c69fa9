WITH split AS (
    SELECT file_name, line_no, line, string_split(line, chr(9)) AS fields,
           regexp_extract(file_name, '^(listings|calendar|reviews|labels)_', 1) AS kind,
           CASE kind
               WHEN 'calendar' THEN ['listing_id', 'date', 'available']
               WHEN 'reviews'
                   THEN ['listing_id', 'id', 'date', 'reviewer_id', 'reviewer_name', 'comments']
               WHEN 'labels' THEN ['id', 'neighbourhood', 'city']
               ELSE first(fields) OVER (PARTITION BY file_name ORDER BY line_no)
           END AS header,
           [if(regexp_full_match(f, ' *[+-]?\d+ *'), try_cast(f AS BIGINT), NULL)
            FOR f IN fields] AS integers,
           [if(regexp_full_match(f, '\d{4}-\d\d-\d\d') AND f >= '0001', try_cast(f AS DATE), NULL)
            FOR f IN fields] AS dates
    FROM export_lines
    WHERE kind <> '')
SELECT *,
       CASE WHEN line = '' THEN 'blank'
            WHEN fields = header THEN 'header'
            WHEN len(fields) < len(header) THEN 'short'
            WHEN len(fields) > len(header) THEN 'long'
            WHEN kind <> 'calendar' AND integers[list_position(header, 'id')] IS NULL THEN 'bad_key'
            WHEN kind IN ('calendar', 'reviews') AND integers[1] IS NULL THEN 'bad_key'
            WHEN kind = 'calendar' AND dates[2] IS NULL THEN 'bad_key'
            ELSE 'good'
       END AS status
FROM split
