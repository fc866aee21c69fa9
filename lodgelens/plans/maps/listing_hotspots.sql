-- uses: listing_distances
WITH RECURSIVE near AS (SELECT id, other_id FROM listing_distances WHERE distance <= 0.25),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 5),
reached AS (
    SELECT id, id AS origin FROM cores
    UNION
    SELECT other_id, origin FROM reached JOIN cores USING (id) JOIN near USING (id))
SELECT id,
       CASE WHEN id IN (FROM cores) THEN 'core'
            WHEN min(origin) IS NOT NULL THEN 'edge'
            ELSE 'noise' END AS role,
       min(origin) AS hotspot_id
FROM (SELECT DISTINCT id FROM near) LEFT JOIN reached USING (id)
GROUP BY id
