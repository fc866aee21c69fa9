-- uses: clean_listings, radius_join, amenity_tokens
WITH entries AS (SELECT id, list(match_form) AS forms FROM amenity_tokens GROUP BY id)
SELECT request_id, date, n, m.listing_id, name, distance, price, minimum_nights,
       coalesce(len([f FOR f IN offered.forms IF list_contains(wanted.forms, f)]), 0)::INT
           AS number_of_common_amenities
FROM radius_join m
JOIN stay_requests r USING (request_id)
JOIN clean_listings l ON l.id = m.listing_id
LEFT JOIN entries offered ON offered.id = m.listing_id
LEFT JOIN entries wanted ON wanted.id = r.listing_id
