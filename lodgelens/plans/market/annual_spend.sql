-- uses: clean_listings
SELECT city, sum(reviews_per_month * 12 / 7e-1 * 3 * price) AS spend_per_year
FROM clean_listings
GROUP BY city
