-- The area under the curve by the rank-sum formula of Mann and Whitney.
WITH cars AS (
    SELECT if(year <= 2021, 'train', 'test') AS split, race_id, finish_position,
           coalesce(is_podium, false) AS positive,
           if(grid_position >= 1, grid_position, 1e6) AS slot
    FROM valid_results WHERE year <= 2024
), classes AS (
    SELECT split, count(*) AS row_count, count(*) FILTER (positive) AS p,
           sum(mean_rank) FILTER (positive) AS ranks,
           count(*) FILTER (positive AND slot <= 3) AS hits,
           count(*) FILTER (positive != (slot <= 3)) AS misses
    FROM (SELECT *, rank() OVER (PARTITION BY split ORDER BY slot DESC)
                    + (count(*) OVER (PARTITION BY split, slot) - 1) / 2 AS mean_rank
          FROM cars)
    GROUP BY ALL
), ordered AS (
    SELECT split, race_id, nullif(corr(slot_rank, finish_rank), 'NaN') AS r
    FROM (SELECT split, race_id,
                 rank() OVER (PARTITION BY race_id ORDER BY slot)
                     + count(*) OVER (PARTITION BY race_id, slot) / 2 AS slot_rank,
                 rank() OVER (PARTITION BY race_id ORDER BY finish_position)
                     + count(*) OVER (PARTITION BY race_id, finish_position) / 2 AS finish_rank
          FROM cars WHERE finish_position IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT split, row_count, (ranks - p * (p + 1) / 2) / nullif(p * (row_count - p), 0) AS roc_auc,
       2 * hits / nullif(2 * hits + misses, 0) AS f_score, count(r) AS races,
       median(r) AS median_spearman
FROM classes LEFT JOIN ordered USING (split)
GROUP BY ALL
