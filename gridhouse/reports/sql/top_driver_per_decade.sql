SELECT DISTINCT ON (decade) *
FROM (SELECT (floor(year / 10) * 10)::INT AS decade, driver_name, count(*) AS wins
      FROM race_analysis WHERE is_winner GROUP BY ALL)
ORDER BY decade, wins DESC, driver_name
