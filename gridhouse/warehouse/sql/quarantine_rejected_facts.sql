SELECT fact, source_id, raceid, driverid, stop, lap,
       concat_ws(',', if(race_key IS NULL, 'race', NULL),
                 if(race_key IS NOT NULL AND date_key IS NULL, 'date', NULL),
                 if(driver_key IS NULL, 'driver', NULL),
                 if(fact != 'pit_stops' AND constructor_key IS NULL, 'constructor', NULL),
                 if(fact = 'results' AND status_key IS NULL, 'status', NULL),
                 if(fact = 'pit_stops' AND stop IS NULL, 'stop', NULL),
                 if(fact = 'pit_stops' AND lap IS NULL, 'lap', NULL)) AS reasons
FROM (SELECT 'results' AS fact, resultid AS source_id, raceid, driverid, constructorid, statusid
      FROM raw_results
      UNION ALL BY NAME
      SELECT 'qualifying' AS fact, qualifyid AS source_id, raceid, driverid, constructorid
      FROM clean_qualifying
      UNION ALL BY NAME
      SELECT 'pit_stops' AS fact, raceid, driverid, stop, lap FROM clean_pit_stops)
LEFT JOIN load_dim_race ON race_id = raceid
LEFT JOIN load_dim_driver ON driver_id = driverid
LEFT JOIN load_dim_constructor ON constructor_id = constructorid
LEFT JOIN load_dim_status ON status_id = statusid
WHERE reasons != ''
