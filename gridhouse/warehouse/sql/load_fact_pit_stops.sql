SELECT race_key, driver_key, date_key, stop AS stop_number, lap AS lap_number,
       $clock(time) AS pit_time_of_day,
       try_cast($lenient(duration) AS DECIMAL(8, 4)) AS pit_duration_s,
       try_cast($whole(p.milliseconds) AS BIGINT) AS pit_duration_ms
FROM clean_pit_stops p
JOIN load_dim_race ON race_id = raceid AND date_key IS NOT NULL
JOIN load_dim_driver ON driver_id = driverid
WHERE stop IS NOT NULL AND lap IS NOT NULL
