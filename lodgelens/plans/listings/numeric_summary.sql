-- uses: clean_listings
SELECT column_name, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM (VALUES ('number_of_reviews'), ('accommodates'), ('minimum_nights'), ('price')) t(column_name)
LEFT JOIN (
    UNPIVOT clean_listings ON number_of_reviews, accommodates, minimum_nights, price
    INTO NAME column_name VALUE value) USING (column_name)
GROUP BY ALL
