-- uses: assign_neighbourhoods
SELECT DISTINCT city, neighbourhood
FROM neighbourhood_labels SEMI JOIN assign_neighbourhoods USING (city, neighbourhood)
