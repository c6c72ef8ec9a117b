SELECT circuit_id, circuit_name, circuit_country AS country, count(DISTINCT race_id) AS races,
       count(*) AS entries, min(year) AS first_year, max(year) AS last_year,
       100 * avg(finished_race::INT) AS classified_pct,
       100 * avg((status_group = 'Accident')::INT) AS accident_pct,
       100 * avg((status_group = 'Mechanical')::INT) AS mechanical_pct,
       100 * avg(if(is_winner, 1, 0)) FILTER (grid_position = 1) AS pole_win_pct,
       avg(grid_position - finish_position) FILTER (grid_position >= 1) AS avg_positions_gained
FROM valid_results
WHERE circuit_id IS NOT NULL
GROUP BY ALL
