SELECT result_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY result_id) THEN 'updated'
            ELSE 'inserted' END AS action,
       update_id, race_id, driver_id, constructor_id, status_id, year, grid_position,
       finish_position, points, finish_position <= 3 AS is_podium
FROM (SELECT * FROM valid_results UNION ALL BY NAME SELECT * FROM valid_updates)
QUALIFY row_number() OVER (
    PARTITION BY result_id ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
