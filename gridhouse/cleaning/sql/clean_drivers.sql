SELECT line_no, driverid, $cleaned(driverref) AS driverref, $cleaned(number) AS number,
       $cleaned(code) AS code, $cleaned(forename) AS forename, $cleaned(surname) AS surname,
       $cleaned(dob) AS dob, $cleaned(nationality) AS nationality, $cleaned(url) AS url,
       $cleaned(d.forename) || ' ' || $cleaned(d.surname) AS full_name
FROM raw_drivers d
QUALIFY line_no = min(line_no) OVER (PARTITION BY driverid)
