SELECT id,
       translate(regexp_replace(description, '[!-,.:-@\[-`{-~]', '', 'g'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalized,
       coalesce(len(regexp_extract_all(normalized, '[^ ]+')), 0)::INT AS n_terms
FROM listings
