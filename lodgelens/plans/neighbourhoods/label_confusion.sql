-- uses: assign_neighbourhoods
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY city, labelled) AS share_of_labelled,
       n_rows / sum(n_rows) OVER (PARTITION BY city, assigned) AS share_of_assigned
FROM (
    SELECT a.city, t.neighbourhood AS labelled, a.neighbourhood AS assigned, count(*) AS n_rows
    FROM neighbourhood_labels t JOIN assign_neighbourhoods a USING (id)
    WHERE t.neighbourhood IS NOT NULL
    GROUP BY ALL)
