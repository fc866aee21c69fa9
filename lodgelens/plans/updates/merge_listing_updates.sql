-- uses: updated_listings
WITH listings AS (FROM updated_listings)
FROM ${clean_listings}
