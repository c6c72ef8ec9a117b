WITH cars AS (
    SELECT CASE WHEN year <= 1993 THEN '1950-1993' WHEN year <= 2010 THEN '1994-2010'
                ELSE '2011-2024' END AS era,
           least(total_pit_stops, 10) AS stops
    FROM race_analysis
    WHERE finished_race AND total_pit_stops <= 11 AND year BETWEEN 1950 AND 2024
), bins AS (
    SELECT era, unnest(range(11))::INT AS stops, count(*) AS total FROM cars GROUP BY era
)
SELECT era, b.stops, count(c.era) AS row_count, count(c.era) / max(total) AS density
FROM bins b LEFT JOIN cars c USING (era, stops)
GROUP BY ALL
