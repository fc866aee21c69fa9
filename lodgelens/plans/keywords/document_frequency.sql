-- uses: term_frequency
SELECT term, count(*) AS df, (SELECT count(*) FROM listings) / count(*) AS idf
FROM term_frequency
GROUP BY term
