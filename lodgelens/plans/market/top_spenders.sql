-- uses: clean_listings
SELECT reviewer_id, reviewer_name, sum(price * 3 / 7e-1) AS money_spent
FROM clean_listings l JOIN reviews ON listing_id = l.id
GROUP BY reviewer_id, reviewer_name
ORDER BY round(sum(price), 6) DESC, reviewer_id, reviewer_name
LIMIT 1
