SELECT race_id, driver_id, year, stop_number, lap_number, pit_duration_s
FROM load_fact_pit_stops
JOIN load_dim_race USING (race_key)
JOIN load_dim_driver USING (driver_key)
