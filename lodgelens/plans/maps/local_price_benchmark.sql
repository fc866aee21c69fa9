-- uses: listing_distances
SELECT id, price, count(*) - 1 AS n_peers,
       median(other_price) FILTER (other_id <> id) AS median_price,
       price / median_price AS price_ratio
FROM listing_distances
WHERE room_type = other_room_type AND price > 0 AND other_price > 0 AND distance <= 1
GROUP BY id, price
