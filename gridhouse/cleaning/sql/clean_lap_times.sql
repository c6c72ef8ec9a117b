SELECT DISTINCT raceid, driverid, lap, position, $unmarked(time) AS time,
       $lenient(l.time)::DOUBLE AS lap_time_s
FROM raw_lap_times l
