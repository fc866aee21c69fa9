SELECT * EXCLUDE (removed, scraped_at, update_id), update_id AS last_update_id
FROM (
    SELECT DISTINCT ON (id) *
    FROM (FROM listings UNION ALL BY NAME FROM listing_updates)
    ORDER BY id, scraped_at DESC NULLS LAST, update_id DESC)
WHERE removed IS NOT TRUE
