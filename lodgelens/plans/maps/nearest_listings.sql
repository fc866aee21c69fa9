-- uses: listing_distances
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(distance, 6), other_id)::INT AS rank,
       other_id, distance
FROM listing_distances
WHERE id <> other_id
QUALIFY rank <= 5
