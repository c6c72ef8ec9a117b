SELECT result_id, race_id, year, round, race_name, race_date, circuit_name, circuit_country,
       driver_id, driver_name, driver_nationality, constructor_name, constructor_nationality,
       status, status_group, grid_position, finish_position, position_order, points,
       laps_completed, race_time_ms, fastest_lap_time_s, fastest_lap_speed, is_podium, is_winner,
       is_points_finish, finished_race, quali_position, best_quali_time_s,
       total_stops AS total_pit_stops, avg_duration_s AS avg_pit_duration_s, total_pit_time_s,
       min_stop_s, max_stop_s
FROM valid_results
LEFT JOIN valid_qualifying USING (race_id, driver_id, year)
LEFT JOIN pit_aggregates USING (race_id, driver_id)
WHERE circuit_id IS NOT NULL
