SELECT race_id, driver_id, count(*) AS total_stops, avg(pit_duration_s) AS avg_duration_s,
       sum(pit_duration_s)::DECIMAL(18, 4) AS total_pit_time_s, min(pit_duration_s) AS min_stop_s,
       max(pit_duration_s) AS max_stop_s
FROM valid_pit_stops
GROUP BY ALL
