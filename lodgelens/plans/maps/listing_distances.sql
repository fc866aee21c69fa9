-- uses: located_listings
SELECT a.id, a.room_type, a.price,
       b.id AS other_id, b.room_type AS other_room_type, b.price AS other_price,
       2 * 6371 * asin(sqrt(least(1,
           sin((b.phi - a.phi) / 2) ** 2
           + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2))) AS distance
FROM located_listings a, located_listings b
