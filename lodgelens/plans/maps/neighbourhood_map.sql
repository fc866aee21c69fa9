-- uses: boundary_edges, point_in_polygon_join, clean_listings
WITH ring_areas AS (
    SELECT feature_idx,
           if(ring_no = 1, 1, -1) * 111.195::DOUBLE ** 2 * abs(
               sum((x2 - x1) * ((y1 - south) + (y2 - south))) / 2
               * cos(radians((min(y1) + max(y1)) / 2))) AS area
    FROM (SELECT *, min(y1) OVER (PARTITION BY feature_idx, polygon_no, ring_no) AS south
          FROM boundary_edges)
    GROUP BY feature_idx, polygon_no, ring_no),
held AS (
    SELECT feature_idx, count(*) AS n, avg(price) AS avg_price
    FROM point_in_polygon_join JOIN clean_listings USING (id)
    GROUP BY feature_idx)
SELECT feature_idx, neighbourhood, coalesce(n, 0) AS n_listings, avg_price,
       if(area >= 1e-6, area, 0) AS area_km2, n_listings / nullif(area_km2, 0) AS listings_per_km2
FROM boundaries
LEFT JOIN held USING (feature_idx)
LEFT JOIN (SELECT feature_idx, sum(area) AS area FROM ring_areas GROUP BY ALL) USING (feature_idx)
