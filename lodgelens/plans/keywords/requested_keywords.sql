-- uses: term_frequency, document_frequency
WITH members AS (
    SELECT request_id, listing_id AS id FROM keyword_requests WHERE flag = '-l'
    UNION
    SELECT request_id, id
    FROM keyword_requests JOIN neighbourhood_labels USING (neighbourhood)
    WHERE flag = '-n'),
pooled AS (
    SELECT request_id, term, sum(occurrences) AS n
    FROM term_frequency JOIN members USING (id)
    GROUP BY ALL)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY n / df DESC, term)::INT AS rank,
       term, n / sum(n) OVER (PARTITION BY request_id) * idf AS tf_idf
FROM pooled JOIN document_frequency USING (term)
QUALIFY rank <= 100
