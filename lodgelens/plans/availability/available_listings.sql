-- uses: clean_listings
SELECT id, name, city, room_type, price
FROM clean_listings
WHERE id IN (SELECT listing_id FROM calendar WHERE date = DATE '2016-12-15' AND available = 't')
