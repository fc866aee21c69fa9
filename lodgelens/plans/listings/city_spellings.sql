SELECT city, count(*) AS n_listings,
       first(city) OVER (
           PARTITION BY translate(regexp_replace(city, '[\x09-\x0D -/:-@\[-`{-~]', '', 'g'),
                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           ORDER BY count(*) DESC, city
       ) AS usual_spelling
FROM listings
WHERE city IS NOT NULL
GROUP BY city
