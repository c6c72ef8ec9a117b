SELECT grid_bin, bin_no, count(*) AS classified,
       count(*) FILTER (finish_position <= grid_position) AS kept_or_improved,
       100 * avg((finish_position <= grid_position)::INT) AS kept_pct
FROM results_by_grid_bin
WHERE finished_race
GROUP BY ALL
