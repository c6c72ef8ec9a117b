SELECT resultid, raceid, driverid, constructorid, $foreign(number) AS number,
       $foreign(grid) AS grid, $foreign(position) AS position,
       $foreign(positiontext) AS positiontext, $foreign(positionorder) AS positionorder,
       $foreign(points) AS points, $foreign(laps) AS laps, $foreign(time) AS time,
       $foreign(s.milliseconds) AS milliseconds, $foreign(fastestlap) AS fastestlap,
       $foreign(fastestlaptime) AS fastestlaptime, statusid
FROM raw_sprint_results s
