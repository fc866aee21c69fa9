-- uses: clean_listings, known_days
SELECT city, count(*) AS n_listings,
       sum(reviews_per_month * 12 / 7e-1 * 3 * price) AS by_reviews,
       sum(price * 365 * share) AS by_calendar,
       by_calendar / nullif(by_reviews, 0) AS ratio
FROM clean_listings
JOIN (SELECT listing_id, avg((NOT is_free)::INT) AS share FROM known_days GROUP BY listing_id)
    ON listing_id = id
WHERE city IS NOT NULL AND price IS NOT NULL AND reviews_per_month IS NOT NULL
GROUP BY city
