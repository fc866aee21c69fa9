-- uses: known_days
WITH free AS (SELECT listing_id, date FROM known_days WHERE is_free),
firsts AS (FROM free a ANTI JOIN free b ON a.listing_id = b.listing_id AND b.date = a.date - 1),
lasts AS (FROM free a ANTI JOIN free b ON a.listing_id = b.listing_id AND b.date = a.date + 1)
SELECT f.listing_id, f.date AS first_date, min(l.date) AS last_date,
       (last_date - first_date + 1)::INT AS nights
FROM firsts f JOIN lasts l ON l.listing_id = f.listing_id AND l.date >= f.date
GROUP BY f.listing_id, f.date
