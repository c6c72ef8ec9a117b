SELECT DISTINCT qualifyid, raceid, driverid, constructorid, $unmarked(number) AS number,
       $unmarked(position) AS position, $unmarked(q1) AS q1, $unmarked(q2) AS q2,
       $unmarked(q3) AS q3, $lenient(q.q1)::DOUBLE AS q1_s, $lenient(q.q2)::DOUBLE AS q2_s,
       $lenient(q.q3)::DOUBLE AS q3_s
FROM raw_qualifying q
