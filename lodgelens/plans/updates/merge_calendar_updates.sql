-- uses: known_days, latest_calendar_updates
SELECT listing_id, date, coalesce(available, if(is_free, 't', 'f')) AS available,
       update_id AS last_update_id
FROM known_days FULL JOIN latest_calendar_updates USING (listing_id, date)
