-- uses: located_listings, holding_rings
WITH outside AS (
    SELECT id, longitude AS x, latitude AS y, 111195e-3 AS ky, ky * cos(radians(latitude)) AS kx
    FROM located_listings
    WHERE id NOT IN (SELECT id FROM holding_rings WHERE polygon_no = 1 AND ring_no = 1)),
measured AS (
    SELECT id, feature_idx,
           (x1 - x) * kx AS px, (y1 - y) * ky AS py, (x2 - x1) * kx AS dx, (y2 - y1) * ky AS dy,
           if(dx = 0 AND dy = 0, 0,
              least(1, greatest(0, -(px * dx + py * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((px + t * dx) ** 2 + (py + t * dy) ** 2) AS exact,
           if(exact < 1e-9, 0, exact) AS km
    FROM outside, boundary_edges
    WHERE polygon_no = 1 AND ring_no = 1),
nearest AS (
    SELECT id, min(feature_idx) AS feature_idx, min(km) AS distance
    FROM (FROM measured QUALIFY km <= min(km) OVER (PARTITION BY id) + 1e-9)
    GROUP BY id
    HAVING distance <= 5)
SELECT id, feature_idx, neighbourhood, distance
FROM outside LEFT JOIN nearest USING (id) LEFT JOIN boundaries USING (feature_idx)
