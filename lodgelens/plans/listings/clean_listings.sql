SELECT * EXCLUDE (amount) REPLACE (
    CASE WHEN regexp_full_match(zipcode, ' *[+-]?\d+ *')
         THEN try_cast(zipcode AS INTEGER) END AS zipcode,
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(amount AS DOUBLE))
         THEN try_cast(amount AS DOUBLE) END AS price)
FROM (SELECT *, replace(trim(price, '$'), ',', '') AS amount FROM listings)
