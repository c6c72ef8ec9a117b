WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END
               AS data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name != 'raw_result_updates'
), gaps AS (
    SELECT table_name, column_name, count(*) - count(content) AS missing FROM raw_cells GROUP BY ALL
), sizes AS (
    SELECT table_name, count(*) AS total, count(DISTINCT record) AS different
    FROM (SELECT table_name, row_no, list(delivered ORDER BY column_name) AS record
          FROM raw_cells WHERE column_name != 'line_no' GROUP BY ALL)
    GROUP BY ALL
)
SELECT table_name, column_name, column_no, data_type, coalesce(missing, 0) AS null_count,
       row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_no)::INT
           AS null_rank,
       coalesce(total, 0) AS row_count,
       count(*) OVER (PARTITION BY table_name)::INT AS column_count,
       coalesce(total - different, 0) AS duplicate_rows
FROM declared LEFT JOIN gaps USING (table_name, column_name) LEFT JOIN sizes USING (table_name)
QUALIFY null_rank <= 20
