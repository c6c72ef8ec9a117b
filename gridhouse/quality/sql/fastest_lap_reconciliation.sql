WITH timed AS (
    SELECT raceid, driverid, count(*) AS laps, count(lap_s) AS timed_laps,
           min(lap_s) AS best_lap_s, median(lap_s::DOUBLE) AS median_lap_s
    FROM (SELECT raceid, driverid, lap, min(try_cast($strict(time) AS DECIMAL(10, 4))) AS lap_s
          FROM raw_lap_times GROUP BY ALL)
    GROUP BY ALL
), reported AS (
    SELECT raceid, driverid,
           min(try_cast($strict(fastestlaptime) AS DECIMAL(10, 4))) AS reported_best_s
    FROM raw_results GROUP BY ALL
)
SELECT *, CASE WHEN best_lap_s = reported_best_s THEN 'match'
               WHEN best_lap_s != reported_best_s THEN 'mismatch' ELSE 'unknown' END AS verdict
FROM timed LEFT JOIN reported USING (raceid, driverid)
