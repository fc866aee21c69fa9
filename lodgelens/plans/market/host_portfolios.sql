-- uses: clean_listings
SELECT host_id, count(*) AS n_listings, count(DISTINCT city) AS n_cities,
       min(host_listings_count) AS declared_min, max(host_listings_count) AS declared_max,
       coalesce(bool_or(host_listings_count <> held), false) AS mismatch,
       sum(booked)::BIGINT AS bookings,
       sum(reviews_per_month * 12 / 7e-1 * 3 * price) AS income_per_year
FROM (
    SELECT *, count(*) OVER (PARTITION BY host_id) AS held,
           (SELECT count(*) FROM reviews WHERE listing_id = l.id) AS booked
    FROM clean_listings l)
WHERE host_id IS NOT NULL
GROUP BY host_id
