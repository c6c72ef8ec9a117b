SELECT constructor_id, year, constructor_name, count(*) AS stops,
       count(DISTINCT (race_id, driver_id)) AS cars, stops / cars AS stops_per_car,
       min(pit_duration_s) AS fastest_stop_s, median(pit_duration_s::DOUBLE) AS median_stop_s
FROM valid_pit_stops
JOIN (SELECT DISTINCT ON (race_id, driver_id) race_id, driver_id, constructor_id, constructor_name
      FROM valid_results ORDER BY result_id) USING (race_id, driver_id)
GROUP BY constructor_id, year, constructor_name
