SELECT qualify_id, race_id, driver_id, year, quali_position, best_quali_time_s
FROM load_fact_qualifying
JOIN load_dim_race USING (race_key)
JOIN load_dim_driver USING (driver_key)
