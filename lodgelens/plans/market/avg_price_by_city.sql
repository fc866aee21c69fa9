-- uses: clean_listings
SELECT city, avg(price) AS avg_price FROM clean_listings WHERE city IS NOT NULL GROUP BY city
