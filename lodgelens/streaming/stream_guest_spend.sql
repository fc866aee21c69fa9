-- uses: clean_listings
SELECT reviewer_id, reviewer_name, count(*) AS bookings, sum(price * 3 / 7e-1) AS money_spent,
       max(date) AS last_date
FROM reviews JOIN clean_listings l ON l.id = listing_id
GROUP BY ALL
