SELECT id, (number - 1)::INT AS position, regexp_replace(piece, '["{}]', '', 'g') AS display_form,
       translate(regexp_replace(piece, '[!-,.:-@\[-`{-~]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS match_form
FROM (
    SELECT id, unnest(string_split(amenities, ',')) AS piece,
           generate_subscripts(string_split(amenities, ','), 1) AS number
    FROM listings)
