-- uses: clean_listings, amenity_sets
WITH priced AS (FROM clean_listings WHERE price IS NOT NULL),
offered AS (SELECT DISTINCT room_type, amenity FROM priced JOIN amenity_sets USING (id))
SELECT room_type, o.amenity, count(s.id) AS n_with,
       avg(price) FILTER (s.id IS NOT NULL) AS avg_with,
       avg(price) FILTER (s.id IS NULL) AS avg_without,
       avg_with / nullif(avg_without, 0) AS price_ratio
FROM offered o
JOIN priced p USING (room_type)
LEFT JOIN amenity_sets s ON s.id = p.id AND s.amenity = o.amenity
GROUP BY room_type, o.amenity
