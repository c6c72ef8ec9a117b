SELECT DISTINCT updateid AS update_id, resultid AS result_id,
       CASE WHEN updateid NOT IN (SELECT v.update_id FROM valid_updates v) THEN 'rejected'
            WHEN resultid IN (SELECT f.result_id FROM load_fact_results f) THEN 'duplicate'
            WHEN updateid IN (SELECT min(v.update_id) FROM valid_updates v GROUP BY v.result_id)
                THEN 'appended'
            ELSE 'duplicate' END AS outcome
FROM raw_result_updates
