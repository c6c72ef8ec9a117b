SELECT qualifyid AS qualify_id, race_key, driver_key, constructor_key, date_key,
       $small(position) AS quali_position, try_cast($strict(q1) AS DECIMAL(10, 4)) AS q1_time_s,
       try_cast($strict(q2) AS DECIMAL(10, 4)) AS q2_time_s,
       try_cast($strict(q3) AS DECIMAL(10, 4)) AS q3_time_s,
       least(coalesce(q1_time_s, 9999), coalesce(q2_time_s, 9999), coalesce(q3_time_s, 9999))
           AS best_quali_time_s
FROM clean_qualifying
JOIN load_dim_race ON race_id = raceid AND date_key IS NOT NULL
JOIN load_dim_driver ON driver_id = driverid
JOIN load_dim_constructor ON constructor_id = constructorid
