-- uses: assign_neighbourhoods
SELECT t.city, (SELECT count(*) FROM listings WHERE city = t.city) AS n_predicted,
       count(*) AS n_truth, count(a.id) AS n_joined,
       count(*) FILTER (a.neighbourhood <> t.neighbourhood) AS n_different,
       CASE WHEN (SELECT count(*) FROM listings WHERE city = t.city) = n_truth
            THEN (n_truth - n_different) / n_truth END AS agreement
FROM neighbourhood_labels t
LEFT JOIN assign_neighbourhoods a ON a.id = t.id AND a.city = t.city
WHERE t.city IS NOT NULL
GROUP BY t.city
