SELECT row_number() OVER (ORDER BY statusid) AS status_key, statusid AS status_id, status,
       CASE WHEN status ILIKE '%finished%' THEN 'Finished'
            WHEN status ILIKE '%disqualified%' THEN 'Other'
            WHEN regexp_matches(status, 'accident|collision', 'i') THEN 'Accident'
            WHEN regexp_matches(status,
                'engine|gearbox|transmission|clutch|hydraulics|electrical|suspension|brakes', 'i')
                THEN 'Mechanical'
            ELSE 'Other' END AS status_group
FROM (SELECT statusid, $cleaned(status) AS status FROM raw_status)
WHERE status IS NOT NULL
