SELECT city, avg(reviews_per_month) AS avg_reviews_per_month
FROM listings
WHERE city IS NOT NULL
GROUP BY city
