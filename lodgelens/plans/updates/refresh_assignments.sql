-- uses: updated_listings
SELECT a.*,
       CASE WHEN was.id IS NULL THEN 'new'
            WHEN was.latitude IS DISTINCT FROM u.latitude
              OR was.longitude IS DISTINCT FROM u.longitude THEN 'moved'
            ELSE 'kept' END AS status
FROM (WITH listings AS (FROM updated_listings) FROM ${assign_neighbourhoods}) a
JOIN updated_listings u ON u.id = a.id
LEFT JOIN listings was ON was.id = a.id
