-- uses: assign_neighbourhoods, amenity_tokens
SELECT neighbourhood, city,
       coalesce(string_agg(DISTINCT display_form, ',' ORDER BY display_form), '') AS amenities
FROM assign_neighbourhoods LEFT JOIN amenity_tokens USING (id)
GROUP BY neighbourhood, city
