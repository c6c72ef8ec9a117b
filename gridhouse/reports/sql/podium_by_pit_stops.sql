SELECT total_pit_stops, count(*) AS classified, count(*) FILTER (is_podium) AS podiums,
       100 * avg(is_podium::INT) AS podium_pct
FROM race_analysis
WHERE finished_race AND year >= 2011 AND total_pit_stops <= 5
GROUP BY ALL
