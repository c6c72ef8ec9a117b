SELECT driver_nationality,
       row_number() OVER (ORDER BY podium_pct DESC NULLS LAST, driver_nationality)::INT AS place,
       entries, classified, podium_pct
FROM (SELECT driver_nationality, count(*) AS entries, count(finish_position) AS classified,
             100 * sum(is_podium::INT) / count(finish_position) AS podium_pct
      FROM race_analysis WHERE driver_nationality IS NOT NULL
      GROUP BY ALL ORDER BY entries DESC, driver_nationality LIMIT 10)
