-- uses: updated_listings
WITH listings AS (FROM updated_listings)
SELECT neighbourhood, a.city, count(*) AS n_listings, avg(price) AS avg_price
FROM ${assign_neighbourhoods} a JOIN ${clean_listings} l USING (id)
GROUP BY ALL
