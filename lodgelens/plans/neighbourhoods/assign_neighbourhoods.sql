-- uses: holding_rings
SELECT id, coalesce(neighbourhood, '') AS neighbourhood, city
FROM listings
LEFT JOIN (
    SELECT id, min(feature_idx) AS feature_idx
    FROM holding_rings
    WHERE polygon_no = 1 AND ring_no = 1
    GROUP BY id) USING (id)
LEFT JOIN boundaries USING (feature_idx)
