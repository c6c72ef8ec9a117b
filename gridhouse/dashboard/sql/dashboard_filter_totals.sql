SELECT year, driver_id, constructor_id, count(*) AS entries, count(*) FILTER (is_winner) AS wins,
       count(*) FILTER (is_podium) AS podiums,
       sum(coalesce(points, 0))::DECIMAL(18, 2) AS total_points, avg(finish_position) AS avg_finish
FROM valid_results
GROUP BY CUBE (year, driver_id, constructor_id)
HAVING count(*) > 0
