-- uses: latest_calendar_updates
SELECT listing_id, count(*) FILTER (available = 't') AS days_available,
       count(*) FILTER (available = 'f') AS days_unavailable,
       min(date) FILTER (available = 't') AS first_available
FROM latest_calendar_updates
GROUP BY listing_id
