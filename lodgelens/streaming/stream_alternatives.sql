-- uses: alternative_listings
FROM alternative_listings
