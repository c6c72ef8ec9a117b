SELECT *, rows_offered - rows_loaded AS rows_rejected
FROM (VALUES
    ('dim_date', 1, 27394, 27394),
    ('dim_circuit', 2,
        (SELECT count(*) FROM clean_circuits), (SELECT count(*) FROM load_dim_circuit)),
    ('dim_driver', 3, (SELECT count(*) FROM clean_drivers), (SELECT count(*) FROM load_dim_driver)),
    ('dim_constructor', 4,
        (SELECT count(*) FROM clean_constructors), (SELECT count(*) FROM load_dim_constructor)),
    ('dim_status', 5, (SELECT count(*) FROM raw_status), (SELECT count(*) FROM load_dim_status)),
    ('dim_race', 6, (SELECT count(*) FROM raw_races), (SELECT count(*) FROM load_dim_race)),
    ('fact_results', 7,
        (SELECT count(*) FROM raw_results), (SELECT count(*) FROM load_fact_results)),
    ('fact_qualifying', 8,
        (SELECT count(*) FROM clean_qualifying), (SELECT count(*) FROM load_fact_qualifying)),
    ('fact_pit_stops', 9,
        (SELECT count(*) FROM clean_pit_stops), (SELECT count(*) FROM load_fact_pit_stops))
) AS counts (table_name, load_order, rows_offered, rows_loaded)
