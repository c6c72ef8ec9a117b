WITH records AS (
    SELECT table_name, row_no,
           map(list(column_name ORDER BY column_name), list(content ORDER BY column_name)) AS record
    FROM raw_cells WHERE column_name != 'line_no' GROUP BY ALL
), keyed AS (
    SELECT *, [record[name] FOR name IN string_split(key_columns, ',')] AS parts
    FROM records
    JOIN (VALUES ('raw_circuits', 'circuitid'), ('raw_drivers', 'driverid'),
                 ('raw_constructors', 'constructorid'), ('raw_status', 'statusid'),
                 ('raw_races', 'raceid'), ('raw_results', 'resultid'),
                 ('raw_results', 'raceid,driverid'), ('raw_qualifying', 'qualifyid'),
                 ('raw_qualifying', 'raceid,driverid'), ('raw_pit_stops', 'raceid,driverid,stop'),
                 ('raw_lap_times', 'raceid,driverid,lap')
         ) AS checked (table_name, key_columns) USING (table_name)
)
SELECT table_name, key_columns, array_to_string(parts, ',') AS key_value, count(*) AS row_count,
       count(DISTINCT record) AS versions
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING count(*) > 1
