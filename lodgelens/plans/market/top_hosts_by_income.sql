-- uses: clean_listings
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY round(sum(price), 6) DESC, host_id, host_name)::INT AS rank,
       host_id, host_name, sum(price) AS income
FROM clean_listings JOIN calendar ON listing_id = id
WHERE available = 'f' AND city IS NOT NULL
GROUP BY city, host_id, host_name
QUALIFY rank <= 3
