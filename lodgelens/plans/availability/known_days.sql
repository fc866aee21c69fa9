SELECT listing_id, date, bool_or(available = 't') AS is_free
FROM calendar
WHERE available IN ('t', 'f')
GROUP BY listing_id, date
