SELECT year, count(*) AS races, median(spearman) AS median_spearman,
       (SELECT median(spearman) FROM spearman_by_race) AS overall_median
FROM spearman_by_race
GROUP BY year
