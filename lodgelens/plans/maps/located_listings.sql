-- uses: clean_listings
SELECT *, radians(latitude) AS phi, radians(longitude) AS theta
FROM clean_listings
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
