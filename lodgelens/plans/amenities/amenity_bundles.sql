-- uses: amenity_sets
WITH RECURSIVE holders AS (
    SELECT id, []::VARCHAR[] AS items FROM listings
    UNION ALL
    SELECT id, list_append(items, amenity)
    FROM holders JOIN amenity_sets USING (id)
    WHERE amenity > coalesce(items[-1], '')
    QUALIFY 5 * count(*) OVER (PARTITION BY items, amenity) >= (SELECT count(*) FROM listings))
SELECT array_to_string(items, ',') AS bundle, len(items)::INT AS bundle_size,
       count(*) AS n_listings, count(*) / (SELECT count(*) FROM listings) AS support
FROM holders
WHERE len(items) > 0
GROUP BY items
