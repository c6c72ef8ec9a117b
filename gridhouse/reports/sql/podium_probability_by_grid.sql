SELECT grid_position, count(*) AS classified, count(*) FILTER (is_podium) AS podiums,
       100 * avg(is_podium::INT) AS podium_pct
FROM race_analysis
WHERE grid_position <= 20 AND finished_race
GROUP BY ALL
