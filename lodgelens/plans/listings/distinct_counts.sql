-- uses: clean_listings
UNPIVOT (
    SELECT count(DISTINCT COLUMNS(* EXCLUDE (name, description, accommodates, minimum_nights)))
    FROM clean_listings)
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
