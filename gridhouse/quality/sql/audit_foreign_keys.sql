WITH referred AS (
    SELECT table_name, column_name, try_cast(content AS BIGINT) AS ref_id
    FROM raw_cells
    WHERE content IS NOT NULL
      AND (table_name = 'raw_races' AND column_name = 'circuitid'
           OR table_name IN ('raw_results', 'raw_qualifying', 'raw_pit_stops')
              AND column_name IN ('raceid', 'driverid', 'constructorid', 'statusid'))
), listed AS (
    SELECT 'circuitid' AS column_name, circuitid AS ref_id, true AS is_listed FROM raw_circuits
    UNION SELECT 'raceid', raceid, true FROM raw_races
    UNION SELECT 'driverid', driverid, true FROM raw_drivers
    UNION SELECT 'constructorid', constructorid, true FROM raw_constructors
    UNION SELECT 'statusid', statusid, true FROM raw_status
), loaded AS (
    SELECT 'circuitid' AS column_name, circuit_id AS ref_id, true AS usable FROM load_dim_circuit
    UNION SELECT 'raceid', race_id, date_key IS NOT NULL FROM load_dim_race
    UNION SELECT 'driverid', driver_id, true FROM load_dim_driver
    UNION SELECT 'constructorid', constructor_id, true FROM load_dim_constructor
    UNION SELECT 'statusid', status_id, true FROM load_dim_status
)
SELECT table_name, column_name, ref_id,
       CASE WHEN is_listed IS NULL THEN 'unknown' WHEN usable IS NULL THEN 'rejected'
            ELSE 'undated' END AS reason,
       count(*) AS row_count
FROM referred
LEFT JOIN listed USING (column_name, ref_id)
LEFT JOIN loaded USING (column_name, ref_id)
WHERE usable IS NOT TRUE
GROUP BY ALL
