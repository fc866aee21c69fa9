-- uses: located_listings
SELECT request_id, b.id AS listing_id,
       2 * 6371 * asin(sqrt(least(1,
           sin((b.phi - a.phi) / 2) ** 2
           + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2))) AS distance
FROM stay_requests r
JOIN located_listings a ON a.id = r.listing_id
JOIN located_listings b ON b.room_type = a.room_type
WHERE b.price <= a.price * (1 + price_pct / 100) AND distance <= radius_km
