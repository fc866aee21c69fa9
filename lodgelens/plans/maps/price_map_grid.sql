-- uses: located_listings
SELECT cells_per_degree,
       floor(latitude * cells_per_degree)::INT AS cell_y,
       floor(longitude * cells_per_degree)::INT AS cell_x,
       count(*) AS n_listings, avg(price) AS avg_price, max(price) AS max_price
FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM located_listings)
GROUP BY ALL
