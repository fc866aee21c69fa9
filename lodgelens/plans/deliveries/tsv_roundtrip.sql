SELECT update_id, id, coalesce(name, '') AS name, coalesce(description, '') AS description,
       coalesce(amenities, '') AS amenities, coalesce(price, '') AS price, latitude, longitude
FROM listing_updates
WHERE NOT regexp_matches(concat(name, description, amenities, price), '[\t\n\r]')
