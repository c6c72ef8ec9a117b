SELECT driver_id, race_id, year, race_date, row_number() OVER season::INT AS race_no, race_points,
       sum(race_points) OVER season::DECIMAL(18, 2) AS season_points
FROM (SELECT driver_id, race_id, year, race_date,
             sum(coalesce(points, 0))::DECIMAL(18, 2) AS race_points
      FROM valid_results GROUP BY ALL)
WINDOW season AS (PARTITION BY driver_id, year ORDER BY race_date, race_id)
