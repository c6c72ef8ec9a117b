SELECT *, 0::BIGINT AS rows_after
FROM (SELECT table_name AS object_name, 'table' AS kind, rows_loaded AS rows_before
      FROM load_warehouse
      UNION ALL SELECT 'vw_race_analysis', 'view', count(*) FROM race_analysis
      UNION ALL SELECT 'vw_driver_season', 'view', count(*) FROM driver_season
      UNION ALL SELECT 'vw_constructor_season', 'view', count(*) FROM constructor_season
      UNION ALL SELECT 'vw_qualifying_vs_race', 'view', count(*) FROM qualifying_vs_race
      UNION ALL SELECT 'vw_pitstop_strategy', 'view', count(*) FROM pitstop_strategy)
