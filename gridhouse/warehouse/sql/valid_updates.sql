SELECT DISTINCT resultid AS result_id, updateid AS update_id, issued_at, race_id, driver_id,
       constructor_id, status_id, year, $small(grid) AS grid_position,
       $small(position) AS finish_position, try_cast($number(points) AS DECIMAL(5, 2)) AS points
FROM raw_result_updates
JOIN load_dim_race ON race_id = raceid AND date_key IS NOT NULL
JOIN load_dim_driver ON driver_id = driverid
JOIN load_dim_constructor ON constructor_id = constructorid
JOIN load_dim_status ON status_id = statusid
