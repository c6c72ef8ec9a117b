SELECT race_id, driver_id, quali_position, best_quali_time_s, finish_position, grid_position,
       is_podium, points, year
FROM valid_results JOIN valid_qualifying USING (race_id, driver_id, year)
WHERE quali_position IS NOT NULL AND finished_race
