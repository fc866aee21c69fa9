WITH scrapes AS (
    SELECT listing_id, date, scraped_at, arg_max(available, update_id) AS flag
    FROM calendar_updates
    WHERE available IN ('t', 'f')
    GROUP BY listing_id, date, scraped_at),
changes AS (
    SELECT listing_id AS id, date - scraped_at::DATE AS days, flag,
           coalesce(lag(flag) OVER (PARTITION BY listing_id, date ORDER BY scraped_at), available) AS was
    FROM scrapes
    LEFT JOIN (SELECT DISTINCT listing_id, date, available FROM calendar WHERE available = 't')
        USING (listing_id, date))
SELECT city, count(*) AS n_booked_nights, avg(days) AS avg_lead_days,
       median(days) AS median_lead_days, max(days)::INT AS max_lead_days
FROM changes JOIN listings USING (id)
WHERE was = 't' AND flag = 'f' AND days >= 0 AND city IS NOT NULL
GROUP BY city
