SELECT row_number() OVER (ORDER BY line_no) AS constructor_key, constructorid AS constructor_id,
       constructorref AS constructor_ref, name AS constructor_name, nationality, url
FROM clean_constructors
WHERE constructorref IS NOT NULL AND name IS NOT NULL
