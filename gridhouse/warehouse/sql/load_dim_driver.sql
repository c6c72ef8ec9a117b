SELECT row_number() OVER (ORDER BY line_no) AS driver_key, driverid AS driver_id,
       driverref AS driver_ref, number AS driver_number, code AS driver_code,
       concat_ws(' ', forename, surname) AS full_name, $day(dob) AS date_of_birth, nationality, url
FROM clean_drivers
WHERE driverref IS NOT NULL
