-- uses: boundary_edges
SELECT id, feature_idx, polygon_no, ring_no
FROM listings JOIN boundary_edges ON least(y1, y2) < latitude AND latitude <= greatest(y1, y2)
WHERE longitude <= least(greatest(x1, x2), (latitude - y1) * (x2 - x1) / (y2 - y1) + x1)
GROUP BY ALL
HAVING count(*) % 2 = 1
