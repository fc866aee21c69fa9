-- uses: clean_listings
SELECT country, state, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM clean_listings
GROUP BY ALL
