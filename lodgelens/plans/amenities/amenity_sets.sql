-- uses: amenity_tokens
SELECT DISTINCT id, match_form AS amenity FROM amenity_tokens WHERE match_form <> ''
