SELECT DISTINCT ON (listing_id, date) *
FROM calendar_updates
WHERE available IN ('t', 'f')
ORDER BY listing_id, date, scraped_at DESC, update_id DESC
