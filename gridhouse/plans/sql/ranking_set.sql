SELECT race_id, year, round, race_name, driver_name, constructor_name, quali_position,
       grid_position, finish_position, position_order, is_podium, points
FROM valid_results LEFT JOIN valid_qualifying USING (race_id, driver_id, year)
WHERE year >= 1994 AND grid_position IS NOT NULL AND finished_race
