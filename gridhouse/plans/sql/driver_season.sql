-- The means are rounded in whole numbers, as DuckDB divides decimals in floating point.
SELECT year, driver_name, driver_nationality, constructor_name, count(*) AS races,
       sum(points)::DECIMAL(18, 2) AS total_points, sum(is_winner::INT)::BIGINT AS wins,
       sum(is_podium::INT)::BIGINT AS podiums,
       ((200 * sum(grid_position) + sign(sum(grid_position)) * count(grid_position))
        // (2 * count(grid_position)) * 0.01)::DECIMAL(7, 2) AS avg_grid,
       ((200 * sum(finish_position) + sign(sum(finish_position)) * count(finish_position))
        // (2 * count(finish_position)) * 0.01)::DECIMAL(7, 2) AS avg_finish,
       min(finish_position) AS best_result
FROM valid_results
GROUP BY ALL
