-- uses: normalize_text
SELECT id, term, count(*) AS occurrences, count(*) / n_terms AS tf
FROM (SELECT id, n_terms, unnest(string_split(normalized, ' ')) AS term FROM normalize_text)
WHERE term <> ''
GROUP BY id, term, n_terms
