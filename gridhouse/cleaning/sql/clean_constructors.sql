SELECT line_no, constructorid, $cleaned(constructorref) AS constructorref, $cleaned(name) AS name,
       $cleaned(nationality) AS nationality, $cleaned(url) AS url
FROM raw_constructors
QUALIFY line_no = min(line_no) OVER (PARTITION BY constructorid)
