-- uses: scored_candidates
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY number_of_common_amenities DESC, name DESC, distance DESC, price DESC,
                    listing_id
       )::INT AS rank,
       listing_id, name AS listing_name, number_of_common_amenities, distance, price
FROM scored_candidates SEMI JOIN (FROM calendar WHERE available = 't') USING (listing_id, date)
QUALIFY rank <= n
