SELECT raceid, session, $day(day_text) AS session_date,
       $clock(time_text) IS NOT NULL AS time_known,
       $day(day_text) + coalesce($clock(time_text), '00:00:00')::TIME AS starts_at
FROM (SELECT raceid, unnest(['fp1', 'fp2', 'fp3', 'quali', 'sprint', 'race']) AS session,
             unnest([fp1_date, fp2_date, fp3_date, quali_date, sprint_date, date]) AS day_text,
             unnest([fp1_time, fp2_time, fp3_time, quali_time, sprint_time, time]) AS time_text
      FROM raw_races)
WHERE $cleaned(day_text) IS NOT NULL
