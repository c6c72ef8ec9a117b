SELECT constructor_name,
       row_number() OVER (ORDER BY podiums / entries DESC, constructor_name)::INT AS place,
       entries, podiums, 100 * podiums / entries AS podium_pct
FROM (SELECT constructor_name, count(*) AS entries, count(*) FILTER (is_podium) AS podiums
      FROM race_analysis GROUP BY ALL)
WHERE entries >= 100
QUALIFY place <= 15
