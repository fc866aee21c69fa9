WITH middles AS (
    SELECT city, median(cos(radians(latitude)) * cos(radians(longitude))) AS x,
           median(cos(radians(latitude)) * sin(radians(longitude))) AS y,
           median(sin(radians(latitude))) AS z
    FROM listings
    WHERE city <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY city
    HAVING count(*) >= 3),
centres AS (
    SELECT city, atan2(z, sqrt(x * x + y * y)) AS phi, atan2(y, x) AS theta
    FROM middles
    WHERE sqrt(x * x + y * y + z * z) >= 1e-9),
measured AS (
    SELECT id, city, latitude, longitude, abs(latitude) <= 90 AND abs(longitude) <= 180 AS located,
           [if(abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND phi IS NOT NULL,
               2 * 6371 * asin(sqrt(least(1,
                   sin((radians(p[1]) - phi) / 2) ** 2
                   + cos(phi) * cos(radians(p[1])) * sin((radians(p[2]) - theta) / 2) ** 2))),
               NULL)
            FOR p IN [[latitude, longitude], [longitude, latitude]]] AS km
    FROM listings LEFT JOIN centres USING (city)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT id, city, latitude, longitude, km[1] AS distance,
       CASE WHEN km[2] <= 50 THEN 'swapped' WHEN located THEN 'far' ELSE 'out_of_range' END AS problem
FROM measured
WHERE NOT located OR km[1] > 50
