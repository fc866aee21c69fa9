WITH words AS (
    SELECT listing_id,
           unnest(string_split(
               translate(regexp_replace(comments, '[!-,.:-@\[-`{-~]', '', 'g'),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')) AS term
    FROM (SELECT DISTINCT ON (id) * FROM reviews)),
pooled AS (
    SELECT listing_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM words
    WHERE term <> ''
    GROUP BY listing_id, term)
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY n / df DESC, term)::INT AS rank, term,
       n / sum(n) OVER (PARTITION BY listing_id)
           * (SELECT count(DISTINCT listing_id) FROM reviews) / df AS tf_idf
FROM pooled
QUALIFY rank <= 100
