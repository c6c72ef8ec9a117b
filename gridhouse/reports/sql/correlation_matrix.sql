WITH pairs AS (
    SELECT a, unnest(range(a + 1, 11)) AS b,
           ['grid_position', 'finish_position', 'points', 'laps_completed', 'fastest_lap_time_s',
            'fastest_lap_speed', 'quali_position', 'best_quali_time_s', 'total_stops',
            'avg_pit_duration_s'] AS names
    FROM range(1, 10) AS firsts (a)
), observed AS (
    SELECT [grid_position, finish_position, points, laps_completed, fastest_lap_time_s,
            fastest_lap_speed, quali_position, best_quali_time_s, total_pit_stops,
            avg_pit_duration_s]::DOUBLE[] AS v
    FROM race_analysis
)
SELECT names[a] AS variable_a, names[b] AS variable_b, count(v) AS row_count,
       nullif(corr(v[a], v[b]), 'NaN') AS pearson
FROM pairs LEFT JOIN observed ON v[a] IS NOT NULL AND v[b] IS NOT NULL
GROUP BY ALL
