WITH scored AS (
    SELECT is_podium, (points * 100)::BIGINT AS cents
    FROM race_analysis WHERE finished_race AND points IS NOT NULL
), bins AS (
    SELECT is_podium, low, span, unnest(range(1, if(span = 0, 2, 31)))::INT AS bin_no
    FROM (SELECT is_podium, min(cents) AS low, max(cents) - min(cents) AS span
          FROM scored GROUP BY ALL)
)
SELECT b.is_podium, bin_no, round((low + span * (bin_no - 1) / 30) / 100, 6) AS bin_low,
       round((low + span * bin_no / 30) / 100, 6) AS bin_high, count(cents) AS row_count
FROM bins b
LEFT JOIN scored s ON s.is_podium = b.is_podium AND 30 * (cents - low) >= span * (bin_no - 1)
    AND (30 * (cents - low) < span * bin_no OR bin_no = 30 OR span = 0)
GROUP BY ALL
