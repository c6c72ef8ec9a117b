SELECT row_number() OVER (ORDER BY line_no) AS circuit_key, circuitid AS circuit_id,
       circuitref AS circuit_ref, name AS circuit_name, location, country,
       try_cast($number(lat) AS DECIMAL(9, 6)) AS latitude,
       try_cast($number(lng) AS DECIMAL(9, 6)) AS longitude,
       try_cast($whole(alt) AS INT) AS altitude_m, url
FROM clean_circuits
WHERE circuitref IS NOT NULL AND name IS NOT NULL
