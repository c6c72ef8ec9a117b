SELECT f.*, race_id, year, round, race_name, DATE '1949-12-31' + f.date_key::INT AS race_date,
       circuit_id, circuit_name, country AS circuit_country, driver_id, full_name AS driver_name,
       d.nationality AS driver_nationality, constructor_id, constructor_name,
       c.nationality AS constructor_nationality, status_id, status, status_group
FROM load_fact_results f
JOIN load_dim_race USING (race_key)
JOIN load_dim_driver d USING (driver_key)
JOIN load_dim_constructor c USING (constructor_key)
JOIN load_dim_status USING (status_key)
LEFT JOIN load_dim_circuit USING (circuit_key)
