SELECT city, sum(reviews_per_month * 12 / 7e-1 * 3) AS nights_per_year FROM listings GROUP BY city
