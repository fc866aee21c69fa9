-- uses: alternative_listings
SELECT request_id, listing_id,
       CASE WHEN coalesce(n, 0) < 1 OR coalesce(radius_km, -1) < 0
              OR date IS NULL OR price_pct IS NULL THEN 'invalid_request'
            WHEN id IS NULL THEN 'unknown_listing'
            WHEN id NOT IN (SELECT id FROM located_listings) THEN 'no_position'
            WHEN price IS NULL THEN 'no_price'
            WHEN room_type IS NULL THEN 'no_room_type'
            ELSE 'nothing_on_offer' END AS reason
FROM stay_requests LEFT JOIN clean_listings ON id = listing_id
WHERE request_id NOT IN (SELECT request_id FROM alternative_listings)
