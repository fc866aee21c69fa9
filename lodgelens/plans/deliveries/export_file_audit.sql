-- uses: classified_lines
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'long') AS n_long,
       count(*) FILTER (status = 'bad_key') AS n_bad_key,
       count(*) FILTER (status = 'good') AS n_good
FROM classified_lines
GROUP BY file_name
