SELECT table_name, load_order,
       CASE sign(load_order - min(if(bad_rows > 0, load_order, NULL)) OVER ())
            WHEN 0 THEN 'refused' WHEN 1 THEN 'blocked' ELSE 'passed' END AS outcome,
       coalesce(bad_rows, 0) AS bad_rows, first_bad_id, bad_columns, rows_loaded AS rows_stored
FROM load_warehouse
LEFT JOIN (
    SELECT table_name, count(*) AS bad_rows, min(id) AS first_bad_id,
           array_to_string(list_sort(list_distinct(flatten(list(faults)))), ',') AS bad_columns
    FROM (
        SELECT 'dim_circuit' AS table_name, circuitid AS id,
               [if(circuitref IS NULL, 'circuitref', NULL), if(name IS NULL, 'name', NULL)] AS faults
        FROM clean_circuits
        UNION ALL SELECT 'dim_driver', driverid, [if(driverref IS NULL, 'driverref', NULL)]
        FROM clean_drivers
        UNION ALL SELECT 'dim_constructor', constructorid,
               [if(constructorref IS NULL, 'constructorref', NULL), if(name IS NULL, 'name', NULL)]
        FROM clean_constructors
        UNION ALL SELECT 'dim_status', statusid, [if($cleaned(status) IS NULL, 'status', NULL)]
        FROM raw_status
        UNION ALL SELECT 'dim_race', raceid,
               [if(year IS NULL, 'year', NULL), if(round IS NULL, 'round', NULL),
                if(name IS NULL, 'name', NULL)]
        FROM clean_races
        UNION ALL SELECT 'fact_' || fact, if(fact = 'pit_stops', raceid, source_id),
               string_split(regexp_replace(replace(reasons, 'date', 'race'),
                                           '(race|driver|constructor|status)', '\1id', 'g'), ',')
        FROM quarantine_rejected_facts)
    WHERE len(list_distinct(faults)) > 0
    GROUP BY table_name) USING (table_name)
