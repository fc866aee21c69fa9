WITH files AS (
    SELECT file_name, if(json_valid(content), content, '{}') -> '$.features[*]' AS features
    FROM boundary_files),
features AS (
    SELECT file_name, (generate_subscripts(features, 1) - 1)::INT AS feature_no,
           unnest(features) AS feature
    FROM files)
SELECT file_name, feature_no,
       row_number() OVER (ORDER BY file_name, feature_no) - 1 AS feature_idx,
       feature ->> '$.properties.neighbourhood' AS neighbourhood,
       feature ->> '$.properties.neighbourhood_group' AS neighbourhood_group,
       try_cast(if(kind = 'Polygon', '[' || nested || ']', nested)::JSON AS DOUBLE[][][][])
           AS coordinates
FROM (
    SELECT *, feature ->> '$.geometry.type' AS kind, feature ->> '$.geometry.coordinates' AS nested
    FROM features)
WHERE kind IN ('Polygon', 'MultiPolygon')
