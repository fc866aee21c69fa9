-- uses: clean_listings, known_days
SELECT city, date, count(*) AS n_listings, count(*) FILTER (NOT is_free) AS n_unavailable,
       n_unavailable / n_listings AS occupancy,
       coalesce(sum(price) FILTER (NOT is_free), 0) AS income
FROM clean_listings JOIN known_days ON listing_id = id
WHERE city IS NOT NULL
GROUP BY city, date
