SELECT year, constructor_name, constructor_nationality, count(*) AS entries,
       sum(points)::DECIMAL(18, 2) AS total_points, sum(is_winner::INT)::BIGINT AS wins,
       sum(is_podium::INT)::BIGINT AS podiums, count(DISTINCT driver_id) AS drivers_used
FROM valid_results
GROUP BY ALL
