-- uses: clean_listings, assign_neighbourhoods
SELECT neighbourhood, city, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       avg(price) AS avg_price, sum(reviews_per_month * 12 / 7e-1 * 3 * price) AS spend_per_year,
       sum(booked)::BIGINT AS bookings, sum(taken)::BIGINT AS unavailable_rows,
       coalesce(sum(taken * price), 0) AS income
FROM (
    SELECT l.*, neighbourhood,
           (SELECT count(*) FROM reviews WHERE listing_id = l.id) AS booked,
           (SELECT count(*) FROM calendar WHERE listing_id = l.id AND available = 'f') AS taken
    FROM clean_listings l JOIN assign_neighbourhoods USING (id))
GROUP BY neighbourhood, city
