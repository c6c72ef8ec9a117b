SELECT year, count(*) AS row_count, median(avg_pit_duration_s) AS median_duration_s
FROM race_analysis
WHERE finished_race AND year >= 1994 AND avg_pit_duration_s IS NOT NULL
GROUP BY ALL
