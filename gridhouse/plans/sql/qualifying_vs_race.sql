SELECT year, race_name, driver_name, constructor_name, quali_position, grid_position,
       finish_position, grid_position - quali_position AS grid_penalty,
       grid_position - finish_position AS positions_gained, is_podium, best_quali_time_s
FROM valid_results JOIN valid_qualifying USING (race_id, driver_id, year)
WHERE quali_position IS NOT NULL
