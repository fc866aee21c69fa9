-- uses: clean_listings
WITH hosts AS (
    SELECT city, sum(price) AS earned,
           earned / sum(earned) OVER (PARTITION BY city) AS share,
           row_number() OVER (PARTITION BY city ORDER BY earned DESC)
               <= ceil(count(*) OVER (PARTITION BY city) / 10) AS is_top
    FROM clean_listings JOIN calendar ON listing_id = id
    WHERE available = 'f' AND city IS NOT NULL AND host_id IS NOT NULL AND price > 0
    GROUP BY city, host_id)
SELECT city, count(*) AS n_hosts, sum(earned) AS income,
       sum(share) FILTER (is_top) AS top_tenth_share, sum(share * share) AS hhi
FROM hosts
GROUP BY city
