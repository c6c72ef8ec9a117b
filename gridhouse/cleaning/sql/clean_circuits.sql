SELECT line_no, circuitid, $cleaned(circuitref) AS circuitref, $cleaned(name) AS name,
       $cleaned(location) AS location, $cleaned(country) AS country, $cleaned(lat) AS lat,
       $cleaned(lng) AS lng, $cleaned(alt) AS alt, $cleaned(url) AS url
FROM raw_circuits
QUALIFY line_no = min(line_no) OVER (PARTITION BY circuitid)
