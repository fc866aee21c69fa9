WITH links AS (
    SELECT DISTINCT listing_id, reviewer_id
    FROM reviews
    WHERE listing_id IN (SELECT id FROM listings))
SELECT a.listing_id,
       row_number() OVER (
           PARTITION BY a.listing_id ORDER BY count(*) DESC, b.listing_id)::INT AS rank,
       b.listing_id AS other_id, count(*) AS shared_guests
FROM links a JOIN links b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, b.listing_id
QUALIFY rank <= 5
