SELECT row_number() OVER (ORDER BY raceid) AS race_key, raceid AS race_id, year, round,
       name AS race_name,
       CASE WHEN year(date) BETWEEN 1950 AND 2024 THEN date - DATE '1949-12-31' END AS date_key,
       circuit_key, $day(fp1_date) AS fp1_date, $day(fp2_date) AS fp2_date,
       $day(fp3_date) AS fp3_date, $day(quali_date) AS quali_date, $day(sprint_date) AS sprint_date
FROM clean_races LEFT JOIN load_dim_circuit ON circuit_id = circuitid
WHERE year IS NOT NULL AND round IS NOT NULL AND name IS NOT NULL
