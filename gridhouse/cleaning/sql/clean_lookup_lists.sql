SELECT 'status' AS dataset, statusid AS id, $cleaned(status) AS value FROM raw_status
UNION ALL
SELECT 'seasons', year, $cleaned(url) FROM raw_seasons
