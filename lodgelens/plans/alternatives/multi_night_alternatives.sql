-- uses: scored_candidates
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY number_of_common_amenities DESC, name DESC, distance DESC, price DESC,
                    listing_id
       )::INT AS rank,
       listing_id, number_of_common_amenities, distance, 3 * price AS stay_price
FROM scored_candidates s
WHERE coalesce(minimum_nights, 0) <= 3
  AND 3 = (SELECT count(DISTINCT c.date)
           FROM calendar c
           WHERE c.listing_id = s.listing_id AND available = 't'
             AND c.date BETWEEN s.date AND s.date + 2)
QUALIFY rank <= n
