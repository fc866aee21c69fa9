SELECT city, count(*) AS n_listings, count(*) - count(reviews_per_month) AS n_filled,
       avg(reviews_per_month) AS avg_before, avg(coalesce(reviews_per_month, 0)) AS avg_after
FROM listings
WHERE city IS NOT NULL
GROUP BY city
