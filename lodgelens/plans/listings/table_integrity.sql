WITH entries AS (
    SELECT 'calendar' AS table_name, listing_id AS listing,
           to_json((listing_id, date)) AS natural_key, to_json(c) AS whole
    FROM calendar c
    UNION ALL
    SELECT 'reviews', listing_id, to_json(id), to_json(r) FROM reviews r
    UNION ALL
    SELECT 'neighbourhood_labels', id, to_json(id), to_json(n) FROM neighbourhood_labels n),
conflicts AS (
    SELECT table_name FROM entries GROUP BY table_name, natural_key
    HAVING count(DISTINCT whole) > 1)
SELECT t.table_name, count(whole) AS n_rows,
       count(whole) - count(l.id) AS n_orphans,
       count(whole) - count(DISTINCT whole) AS n_repeats,
       (SELECT count(*) FROM conflicts c WHERE c.table_name = t.table_name) AS n_conflicts,
       (SELECT count(*) FROM listings) - count(DISTINCT l.id) AS n_uncovered
FROM (VALUES ('calendar'), ('reviews'), ('neighbourhood_labels')) t(table_name)
LEFT JOIN entries USING (table_name)
LEFT JOIN listings l ON l.id = listing
GROUP BY t.table_name
