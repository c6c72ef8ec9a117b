SELECT decade,
       teams[1] AS team_1, counts[1] AS wins_1, teams[2] AS team_2, counts[2] AS wins_2,
       teams[3] AS team_3, counts[3] AS wins_3, teams[4] AS team_4, counts[4] AS wins_4,
       teams[5] AS team_5, counts[5] AS wins_5, teams[6] AS team_6, counts[6] AS wins_6,
       teams[7] AS team_7, counts[7] AS wins_7, teams[8] AS team_8, counts[8] AS wins_8
FROM (SELECT decade, list(constructor_name ORDER BY constructor_name) AS teams,
             list(wins ORDER BY constructor_name) AS counts
      FROM constructor_wins_by_decade
      GROUP BY decade)
