WITH scaled AS (
    SELECT round(spearman * 1e9)::BIGINT AS units FROM spearman_by_race WHERE spearman IS NOT NULL
), bins AS (
    SELECT *, unnest(range(1, if(span = 0, 2, 41)))::INT AS bin_no
    FROM (SELECT min(units) AS low, max(units) - min(units) AS span, median(units) AS middle
          FROM scaled HAVING count(*) > 0)
)
SELECT bin_no, (40 * low + span * (bin_no - 1)) / 40e9 AS bin_low,
       (40 * low + span * bin_no) / 40e9 AS bin_high, count(units) AS races,
       middle / 1e9 AS median_spearman
FROM bins
LEFT JOIN scaled ON 40 * (units - low) >= span * (bin_no - 1)
    AND (40 * (units - low) < span * bin_no OR bin_no = 40 OR span = 0)
GROUP BY ALL
