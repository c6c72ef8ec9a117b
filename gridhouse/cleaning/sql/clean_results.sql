SELECT resultid, raceid, driverid, constructorid, $cleaned(number) AS number,
       $cleaned(grid) AS grid, $cleaned(position) AS position,
       $cleaned(positiontext) AS positiontext, $number(positionorder)::DOUBLE AS positionorder,
       $number(points)::DOUBLE AS points, $number(laps)::DOUBLE AS laps, $cleaned(time) AS time,
       $number(r.milliseconds)::DOUBLE AS milliseconds, $number(fastestlap)::DOUBLE AS fastestlap,
       $number(rank)::DOUBLE AS rank, $cleaned(fastestlaptime) AS fastestlaptime,
       $cleaned(fastestlapspeed) AS fastestlapspeed, statusid
FROM raw_results r
