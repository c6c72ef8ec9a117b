-- Student's t by its finite series, with the coefficients taken from the gamma function.
WITH ranked AS (
    SELECT race_id, year, race_name,
           rank() OVER (PARTITION BY race_id ORDER BY grid_position)
               + (count(*) OVER (PARTITION BY race_id, grid_position) - 1) / 2 AS grid_rank,
           rank() OVER (PARTITION BY race_id ORDER BY finish_position)
               + (count(*) OVER (PARTITION BY race_id, finish_position) - 1) / 2 AS finish_rank
    FROM ranking_set
), races AS (
    SELECT race_id, year, race_name, count(*) AS n, nullif(corr(grid_rank, finish_rank), 'NaN') AS r
    FROM ranked GROUP BY ALL HAVING count(*) >= 5
)
SELECT race_id, year, race_name, n AS n_drivers, round(r, 9) AS spearman,
       round(CASE
           WHEN abs(r) >= 1 THEN 0
           WHEN n % 2 = 0 THEN 1 - abs(r) / sqrt(pi()) * list_sum(
               [exp(lgamma(k + 0.5) - lgamma(k + 1)) * (1 - r * r) ** k
                FOR k IN range((n - 2) // 2)])
           ELSE 1 - 2 / pi() * asin(abs(r)) - abs(r) / sqrt(pi()) * list_sum(
               [exp(lgamma(k + 1) - lgamma(k + 1.5)) * (1 - r * r) ** (k + 0.5)
                FOR k IN range((n - 2) // 2)])
       END, 9) AS p_value
FROM races
