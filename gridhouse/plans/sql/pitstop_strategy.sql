-- The mean is rounded in whole numbers, as DuckDB divides decimals in floating point.
SELECT year, race_name, circuit_name, driver_name, constructor_name, finish_position, is_podium,
       count(*) AS total_stops,
       (((sum(pit_duration_s) * 10000)::BIGINT
         + sign(sum(pit_duration_s))::INT * 5 * count(pit_duration_s))
        // (10 * count(pit_duration_s)) * 0.001)::DECIMAL(10, 3) AS avg_stop_s,
       round(sum(pit_duration_s), 3)::DECIMAL(18, 3) AS total_pit_time_s,
       min(pit_duration_s) AS fastest_stop_s
FROM valid_results JOIN valid_pit_stops USING (race_id, driver_id, year)
WHERE circuit_id IS NOT NULL
GROUP BY ALL
