SELECT DISTINCT raceid, driverid, stop, lap, $cleaned(time) AS time, $cleaned(duration) AS duration,
       $cleaned(p.milliseconds) AS milliseconds, $lenient(p.duration)::DOUBLE AS pit_duration_s
FROM raw_pit_stops p
