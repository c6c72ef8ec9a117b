WITH leaders AS (
    SELECT constructor_name,
           row_number() OVER (ORDER BY sum(coalesce(points, 0)) DESC, constructor_name)::INT
               AS place
    FROM race_analysis GROUP BY constructor_name QUALIFY place <= 5
)
SELECT year, constructor_name, place, sum(coalesce(points, 0))::DECIMAL(18, 2) AS points
FROM race_analysis JOIN leaders USING (constructor_name)
GROUP BY ALL
