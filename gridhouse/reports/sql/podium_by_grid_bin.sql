SELECT grid_bin, bin_no, count(*) AS entries, count(finish_position) AS classified,
       count(*) FILTER (is_podium) AS podiums, 100 * avg(is_podium::INT) AS podium_pct
FROM results_by_grid_bin
GROUP BY ALL
