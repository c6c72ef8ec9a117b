SELECT raceid, year, round, circuitid, $cleaned(name) AS name, $day(r.date) AS date,
       $clock(time) AS time, $cleaned(url) AS url,
       $cleaned(fp1_date) AS fp1_date, $cleaned(fp1_time) AS fp1_time,
       $cleaned(fp2_date) AS fp2_date, $cleaned(fp2_time) AS fp2_time,
       $cleaned(fp3_date) AS fp3_date, $cleaned(fp3_time) AS fp3_time,
       $cleaned(quali_date) AS quali_date, $cleaned(quali_time) AS quali_time,
       $cleaned(sprint_date) AS sprint_date, $cleaned(sprint_time) AS sprint_time,
       strftime($day(r.date), '%d/%m/%Y') AS date_text, year || '_' || round AS year_round
FROM raw_races r
