-- Each present value of a typed column: whether it is readable, and whether it is within its limit.
WITH kinds AS (
    SELECT 'raw_' || dataset AS table_name, unnest(string_split(names, ' ')) AS column_name, kind,
           size, scale
    FROM (VALUES
        ('results', 'grid position positionorder laps fastestlap rank', 'whole', 16, 0),
        ('results', 'milliseconds', 'whole', 64, 0), ('results', 'positiontext', 'text', 6, 0),
        ('results', 'points', 'number', 5, 2), ('results', 'fastestlapspeed', 'number', 8, 3),
        ('results', 'fastestlaptime', 'strict', 10, 4),
        ('qualifying', 'position', 'whole', 16, 0), ('qualifying', 'q1 q2 q3', 'strict', 10, 4),
        ('pit_stops', 'time', 'clock', 0, 0), ('pit_stops', 'duration', 'lenient', 8, 4),
        ('pit_stops', 'milliseconds', 'whole', 64, 0), ('lap_times', 'time', 'lenient', NULL, 0),
        ('races', 'name', 'text', 100, 0),
        ('races', 'date fp1_date fp2_date fp3_date quali_date sprint_date', 'day', 0, 0),
        ('races', 'time fp1_time fp2_time fp3_time quali_time sprint_time', 'clock', 0, 0),
        ('drivers', 'driverref', 'text', 50, 0), ('drivers', 'number', 'text', 10, 0),
        ('drivers', 'code', 'text', 5, 0), ('drivers', 'full_name', 'text', 100, 0),
        ('drivers', 'dob', 'day', 0, 0), ('drivers', 'nationality', 'text', 60, 0),
        ('drivers', 'url', 'text', 255, 0),
        ('constructors', 'constructorref', 'text', 50, 0), ('constructors', 'name', 'text', 100, 0),
        ('constructors', 'nationality', 'text', 60, 0), ('constructors', 'url', 'text', 255, 0),
        ('circuits', 'circuitref', 'text', 50, 0),
        ('circuits', 'name location country', 'text', 100, 0), ('circuits', 'url', 'text', 255, 0),
        ('circuits', 'lat lng', 'number', 9, 6), ('circuits', 'alt', 'whole', 32, 0),
        ('status', 'status', 'text', 60, 0)
    ) AS listed (dataset, names, kind, size, scale)
), cells AS (
    SELECT table_name, column_name, content FROM raw_cells
    UNION ALL
    SELECT 'raw_drivers', 'full_name', concat_ws(' ', $cleaned(forename), $cleaned(surname))
    FROM raw_drivers
), counted AS (
    SELECT *, count(*) AS row_count FROM cells WHERE content IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, content, row_count,
       CASE kind WHEN 'number' THEN try_cast($number(content) AS DECIMAL(38, 12))
                 WHEN 'strict' THEN $strict(content) WHEN 'lenient' THEN $lenient(content)
       END AS amount,
       CASE kind WHEN 'text' THEN true WHEN 'whole' THEN $whole(content) IS NOT NULL
                 WHEN 'day' THEN $day(content) IS NOT NULL
                 WHEN 'clock' THEN $clock(content) IS NOT NULL
                 ELSE amount IS NOT NULL END AS readable,
       CASE kind WHEN 'text' THEN length(content) <= size
                 WHEN 'whole' THEN try_cast($whole(content) AS HUGEINT)
                     BETWEEN -(1::HUGEINT << (size - 1)) AND (1::HUGEINT << (size - 1)) - 1
                 ELSE round(abs(amount) * (10 ** scale)::INT) < 10 ** size END AS fits
FROM counted JOIN kinds USING (table_name, column_name)
