SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY count(*) DESC, reviewer_id, reviewer_name)::INT AS rank,
       reviewer_id, reviewer_name, count(*) AS bookings
FROM listings l JOIN reviews ON listing_id = l.id
WHERE city IS NOT NULL
GROUP BY city, reviewer_id, reviewer_name
QUALIFY rank <= 3
