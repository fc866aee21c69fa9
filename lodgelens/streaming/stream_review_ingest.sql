-- uses: clean_listings
SELECT DISTINCT r.id, listing_id, date, reviewer_id, city, price
FROM reviews r LEFT JOIN clean_listings l ON l.id = listing_id
