SELECT count(*) AS races, median(spearman) AS median_spearman, avg(spearman) AS mean_spearman,
       100 * count(*) FILTER (p_value < 0.05) / nullif(count(*), 0) AS significant_pct
FROM spearman_by_race
