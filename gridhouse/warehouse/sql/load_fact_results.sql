SELECT *, finish_position <= 3 AS is_podium, finish_position = 1 AS is_winner,
       points > 0 AS is_points_finish, finish_position IS NOT NULL AS finished_race
FROM (SELECT resultid AS result_id, race_key, driver_key, constructor_key, status_key, date_key,
             $small(grid) AS grid_position, $small(position) AS finish_position,
             $small(positionorder) AS position_order, $cleaned(positiontext) AS position_text,
             try_cast($number(points) AS DECIMAL(5, 2)) AS points, $small(laps) AS laps_completed,
             try_cast($whole(r.milliseconds) AS BIGINT) AS race_time_ms,
             $small(fastestlap) AS fastest_lap, $small(rank) AS fastest_lap_rank,
             try_cast($strict(fastestlaptime) AS DECIMAL(10, 4)) AS fastest_lap_time_s,
             try_cast($number(fastestlapspeed) AS DECIMAL(8, 3)) AS fastest_lap_speed
      FROM raw_results r
      JOIN load_dim_race ON race_id = raceid AND date_key IS NOT NULL
      JOIN load_dim_driver ON driver_id = driverid
      JOIN load_dim_constructor ON constructor_id = constructorid
      JOIN load_dim_status ON status_id = statusid)
