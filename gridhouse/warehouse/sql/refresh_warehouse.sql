SELECT year, count(DISTINCT race_id) AS races, count(result_id) AS results,
       count(qualify_id) AS qualifying_rows, count(stop_number) AS pit_stops,
       sum(points)::DECIMAL(18, 2) AS total_points,
       sum(pit_duration_s)::DECIMAL(20, 4) AS total_pit_time_s
FROM (SELECT year, race_id, result_id, points FROM valid_results
      UNION ALL BY NAME SELECT year, qualify_id FROM valid_qualifying
      UNION ALL BY NAME SELECT year, stop_number, pit_duration_s FROM valid_pit_stops)
GROUP BY year
