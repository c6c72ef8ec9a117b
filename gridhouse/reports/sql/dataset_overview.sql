SELECT count(*) AS total_rows, count(DISTINCT year) AS seasons, min(year) AS first_year,
       max(year) AS last_year, count(DISTINCT circuit_name) AS circuits,
       count(DISTINCT driver_name) AS drivers, count(DISTINCT constructor_name) AS constructors,
       count(DISTINCT (year, round)) AS races, count(DISTINCT race_id) AS race_ids,
       count(*) FILTER (is_podium) AS podium_rows, 100 * avg(is_podium::INT) AS podium_pct,
       count(total_pit_stops) AS rows_with_pit_data
FROM race_analysis
