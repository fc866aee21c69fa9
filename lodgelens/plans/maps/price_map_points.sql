-- uses: clean_listings
SELECT id, latitude AS lat, longitude AS lon, price FROM clean_listings WHERE city = 'New York'
