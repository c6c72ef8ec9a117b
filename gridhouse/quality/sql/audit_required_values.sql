WITH checked AS (
    SELECT 'raw_circuits' AS table_name, count(*) AS rows_checked,
           MAP {'circuitref': count(circuitref), 'name': count(name)} AS present
    FROM clean_circuits
    UNION ALL
    SELECT 'raw_drivers', count(*), MAP {'driverref': count(driverref)} FROM clean_drivers
    UNION ALL
    SELECT 'raw_constructors', count(*),
           MAP {'constructorref': count(constructorref), 'name': count(name)}
    FROM clean_constructors
    UNION ALL
    SELECT 'raw_status', count(*), MAP {'status': count($cleaned(status))} FROM raw_status
    UNION ALL
    SELECT 'raw_races', count(*),
           MAP {'year': count(year), 'round': count(round), 'name': count(name)}
    FROM clean_races
    UNION ALL
    SELECT 'raw_results', count(*),
           MAP {'raceid': count(raceid), 'driverid': count(driverid),
                'constructorid': count(constructorid), 'statusid': count(statusid)}
    FROM raw_results
    UNION ALL
    SELECT 'raw_qualifying', count(*),
           MAP {'raceid': count(raceid), 'driverid': count(driverid),
                'constructorid': count(constructorid)}
    FROM clean_qualifying
    UNION ALL
    SELECT 'raw_pit_stops', count(*), MAP {'stop': count(stop), 'lap': count(lap)}
    FROM clean_pit_stops
)
SELECT *, null_rows = 0 AS passed
FROM (SELECT table_name, unnest(map_keys(present)) AS column_name, rows_checked,
             rows_checked - unnest(map_values(present)) AS null_rows
      FROM checked)
