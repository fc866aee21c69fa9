-- uses: clean_listings, top_hosts_by_income, top_guests_by_bookings, label_agreement
WITH totals AS (
    SELECT l.city, count(*) AS n_listings, avg(price) AS avg_price,
           avg(reviews_per_month) AS avg_reviews_per_month,
           sum(reviews_per_month * 12 / 7e-1 * 3) AS nights_per_year,
           sum(reviews_per_month * 12 / 7e-1 * 3 * price) AS spend_per_year,
           count(*) FILTER (neighbourhood <> '') AS n_assigned
    FROM clean_listings l JOIN assign_neighbourhoods USING (id)
    GROUP BY l.city)
SELECT city, any_value(COLUMNS(* EXCLUDE (city)))
FROM (
    SELECT * EXCLUDE (n_assigned) FROM totals
    UNION ALL BY NAME
    SELECT city, host_id AS top_host_id, income AS top_host_income
    FROM top_hosts_by_income WHERE rank = 1
    UNION ALL BY NAME
    SELECT city, reviewer_id AS top_guest_id, bookings AS top_guest_bookings
    FROM top_guests_by_bookings WHERE rank = 1
    UNION ALL BY NAME
    SELECT city, n_assigned FROM totals
    UNION ALL BY NAME
    SELECT city, agreement FROM label_agreement WHERE n_predicted > 0)
GROUP BY city
