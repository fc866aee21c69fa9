-- uses: term_frequency, document_frequency
SELECT id, row_number() OVER (PARTITION BY id ORDER BY occurrences / df DESC, term)::INT AS rank,
       term, tf * idf AS tf_idf
FROM term_frequency JOIN document_frequency USING (term)
QUALIFY rank <= 100
