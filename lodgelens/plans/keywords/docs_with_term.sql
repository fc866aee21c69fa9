-- uses: term_frequency
SELECT term, id, occurrences FROM term_frequency WHERE term IN ('wi-fi', 'garden', 'école')
