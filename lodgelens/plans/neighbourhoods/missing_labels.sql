-- uses: assign_neighbourhoods
SELECT DISTINCT city, neighbourhood
FROM neighbourhood_labels ANTI JOIN assign_neighbourhoods USING (city, neighbourhood)
WHERE city IS NOT NULL AND neighbourhood IS NOT NULL
