SELECT city, count(city) AS n_listings FROM listings GROUP BY city
