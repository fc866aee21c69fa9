-- uses: updated_listings, document_frequency
SELECT term, coalesce(was.df, 0) AS df_before, recount.df, recount.idf
FROM (WITH listings AS (FROM updated_listings) FROM ${document_frequency}) recount
LEFT JOIN document_frequency was USING (term)
