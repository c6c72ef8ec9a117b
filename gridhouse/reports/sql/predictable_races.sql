SELECT side,
       row_number() OVER (
           PARTITION BY side ORDER BY if(side = 'most', -spearman, spearman), race_id
       )::INT AS place,
       race_id, year, race_name, spearman, year || ' ' || left(race_name, 20) AS label
FROM (SELECT *, unnest(['most', 'least']) AS side FROM spearman_by_race WHERE spearman IS NOT NULL)
QUALIFY place <= 10
