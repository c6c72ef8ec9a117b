SELECT result_id, race_id, driver_id, constructor_id, circuit_id, year,
       CASE WHEN year <= 2021 THEN 'train' WHEN year <= 2024 THEN 'test' ELSE 'unused' END AS split,
       grid_position,
       count(*) OVER by_driver AS driver_starts, count(podium) OVER by_driver AS driver_podiums,
       count(*) OVER by_team AS constructor_starts,
       count(podium) OVER by_team AS constructor_podiums,
       count(circuit_id) OVER by_circuit AS circuit_starts,
       count(podium * circuit_id) OVER by_circuit AS circuit_podiums,
       podium IS NOT NULL AS on_podium
FROM (SELECT *, if(is_podium, 1, NULL) AS podium FROM valid_results)
WINDOW by_driver AS (PARTITION BY driver_id
                     ORDER BY date_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_team AS (PARTITION BY constructor_id
                   ORDER BY date_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_circuit AS (PARTITION BY driver_id, circuit_id
                      ORDER BY date_key RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
