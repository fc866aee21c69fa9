SELECT host_id, sum(host_listings_count) AS declared, count(*) AS counted
FROM listings
GROUP BY host_id
