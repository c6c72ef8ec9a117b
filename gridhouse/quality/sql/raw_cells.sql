-- Every cell of the profiled tables, with its row as it was delivered.
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no
    FROM (SELECT 'raw_results' AS table_name, to_json(t) AS record FROM raw_results t
          UNION ALL SELECT 'raw_races', to_json(t) FROM raw_races t
          UNION ALL SELECT 'raw_drivers', to_json(t) FROM raw_drivers t
          UNION ALL SELECT 'raw_constructors', to_json(t) FROM raw_constructors t
          UNION ALL SELECT 'raw_status', to_json(t) FROM raw_status t
          UNION ALL SELECT 'raw_circuits', to_json(t) FROM raw_circuits t
          UNION ALL SELECT 'raw_qualifying', to_json(t) FROM raw_qualifying t
          UNION ALL SELECT 'raw_pit_stops', to_json(t) FROM raw_pit_stops t
          UNION ALL SELECT 'raw_lap_times', to_json(t) FROM raw_lap_times t
          UNION ALL SELECT 'raw_seasons', to_json(t) FROM raw_seasons t
          UNION ALL SELECT 'raw_sprint_results', to_json(t) FROM raw_sprint_results t)
)
SELECT table_name, row_no, key AS column_name, value AS delivered, $cleaned(value) AS content
FROM (SELECT table_name, row_no,
             unnest(map_entries(record::MAP(VARCHAR, VARCHAR)), recursive := true)
      FROM numbered)
