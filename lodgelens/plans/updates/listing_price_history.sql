WITH listings AS (
    SELECT DISTINCT ON (id, scraped_at) *
    FROM (SELECT *, false AS removed FROM main.listings UNION ALL BY NAME FROM listing_updates)
    ORDER BY id, scraped_at, update_id DESC),
turns AS (
    SELECT id, scraped_at, removed, price
    FROM ${clean_listings}
    WINDOW w AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
    QUALIFY removed OR lag(removed, 1, true) OVER w OR price IS DISTINCT FROM lag(price) OVER w)
SELECT id, (count(*) FILTER (NOT removed) OVER w)::INT AS period_no, price,
       scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
QUALIFY NOT removed
