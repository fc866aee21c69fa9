-- uses: holding_rings
SELECT DISTINCT id, feature_idx, neighbourhood
FROM (FROM holding_rings WHERE ring_no = 1) outlines
ANTI JOIN (FROM holding_rings WHERE ring_no > 1) holes USING (id, feature_idx, polygon_no)
JOIN boundaries USING (feature_idx)
