SELECT total_pit_stops, count(*) AS row_count, avg(finish_position) AS mean_finish,
       stddev_samp(finish_position) AS std_finish
FROM race_analysis
WHERE finished_race AND total_pit_stops <= 6
GROUP BY ALL
