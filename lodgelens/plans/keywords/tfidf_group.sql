-- uses: assign_neighbourhoods, term_frequency, document_frequency
WITH pooled AS (
    SELECT neighbourhood, term, sum(occurrences) AS n
    FROM term_frequency JOIN assign_neighbourhoods USING (id)
    GROUP BY ALL)
SELECT neighbourhood,
       row_number() OVER (PARTITION BY neighbourhood ORDER BY n / df DESC, term)::INT AS rank,
       term, n / sum(n) OVER (PARTITION BY neighbourhood) * idf AS tf_idf
FROM pooled JOIN document_frequency USING (term)
QUALIFY rank <= 100
