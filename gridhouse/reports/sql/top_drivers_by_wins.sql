SELECT driver_name, row_number() OVER (ORDER BY count(*) DESC, driver_name)::INT AS place,
       count(*) AS wins
FROM race_analysis
WHERE is_winner
GROUP BY driver_name
QUALIFY place <= 10
