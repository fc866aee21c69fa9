-- uses: listing_distances
WITH RECURSIVE links AS (
    SELECT id, other_id
    FROM listing_distances
    WHERE distance <= 0.5 AND room_type = other_room_type AND price > 0 AND other_price > 0
      AND 10 * greatest(price, other_price) <= 13 * least(price, other_price)),
reached AS (
    FROM links
    UNION
    SELECT r.id, l.other_id FROM reached r JOIN links l ON l.id = r.other_id)
SELECT id, min(other_id) AS market_id, count(*) AS market_size FROM reached GROUP BY id
