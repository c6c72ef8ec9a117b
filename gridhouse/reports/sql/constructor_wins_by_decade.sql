WITH victories AS (
    SELECT (floor(year / 10) * 10)::INT AS decade, constructor_name
    FROM race_analysis WHERE is_winner
), leaders AS (
    SELECT constructor_name FROM victories
    GROUP BY ALL ORDER BY count(*) DESC, constructor_name LIMIT 8
), cells AS (
    SELECT decade, unnest((SELECT list(constructor_name) FROM leaders)) AS constructor_name
    FROM (SELECT DISTINCT decade FROM victories JOIN leaders USING (constructor_name))
)
SELECT decade, constructor_name, count(v.decade) AS wins
FROM cells LEFT JOIN victories v USING (decade, constructor_name)
GROUP BY ALL
