SELECT column_name, column_no, total - present AS null_count,
       100 * (total - present) / nullif(total, 0) AS null_pct
FROM (SELECT unnest(['grid_position', 'finish_position', 'quali_position', 'best_quali_time_s',
                     'total_stops', 'points']) AS column_name,
             unnest([1, 2, 3, 4, 5, 6]) AS column_no,
             unnest([count(grid_position), count(finish_position), count(quali_position),
                     count(best_quali_time_s), count(total_pit_stops), count(points)]) AS present,
             count(*) AS total
      FROM race_analysis)
