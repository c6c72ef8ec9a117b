SELECT result_id, race_id, year, round, race_name, driver_name, constructor_name, status,
       quali_position, grid_position, finish_position, points, is_podium, total_pit_stops
FROM race_analysis
JOIN (SELECT year, constructor_name FROM race_analysis
      GROUP BY ALL ORDER BY year DESC, count(*) DESC, constructor_name LIMIT 1
     ) USING (year, constructor_name)
