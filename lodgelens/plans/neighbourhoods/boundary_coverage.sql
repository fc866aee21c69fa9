-- uses: point_in_polygon_join
WITH outlined AS (
    SELECT id, feature_idx AS f FROM holding_rings WHERE polygon_no = 1 AND ring_no = 1),
assigned AS (SELECT id, min(f) AS f FROM outlined GROUP BY id),
held AS (SELECT id, feature_idx AS f FROM point_in_polygon_join)
SELECT feature_idx, neighbourhood,
       (SELECT count(*) FROM assigned WHERE f = feature_idx) AS n_assigned,
       (SELECT count(*) FROM held WHERE f = feature_idx) AS n_held,
       (SELECT count(*) FROM (FROM assigned EXCEPT FROM held) WHERE f = feature_idx) AS n_in_holes,
       (SELECT count(*) FROM (FROM held INTERSECT FROM outlined EXCEPT FROM assigned)
        WHERE f = feature_idx) AS n_shadowed,
       (SELECT count(*) FROM (FROM held EXCEPT FROM outlined)
        WHERE f = feature_idx) AS n_in_other_parts
FROM boundaries
