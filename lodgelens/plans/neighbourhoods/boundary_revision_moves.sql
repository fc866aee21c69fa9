-- uses: assign_neighbourhoods, revised_boundaries
SELECT id, was.city, was.neighbourhood AS old_neighbourhood,
       revised.neighbourhood AS new_neighbourhood
FROM assign_neighbourhoods was
JOIN (WITH boundaries AS (FROM revised_boundaries) FROM ${assign_neighbourhoods}) revised USING (id)
WHERE old_neighbourhood <> new_neighbourhood
