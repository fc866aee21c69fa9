WITH polygons AS (
    SELECT feature_idx, unnest(coordinates) AS polygon,
           generate_subscripts(coordinates, 1) AS polygon_no
    FROM boundaries),
rings AS (
    SELECT feature_idx, polygon_no, unnest(polygon) AS ring,
           generate_subscripts(polygon, 1) AS ring_no
    FROM polygons)
SELECT feature_idx, polygon_no, ring_no,
       unnest([{x1: v[1], y1: v[2], x2: ring[i % len(ring) + 1][1], y2: ring[i % len(ring) + 1][2]}
               FOR v, i IN ring], recursive := true)
FROM rings
WHERE len([v FOR v IN ring IF v[1] IS NULL OR v[2] IS NULL]) = 0
