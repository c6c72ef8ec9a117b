SELECT if(year < 2000, 'classic', 'modern') AS era, count(*) AS row_count,
       nullif(corr(grid_position, finish_position), 'NaN') AS pearson
FROM race_analysis
WHERE grid_position IS NOT NULL AND finished_race
GROUP BY ALL
