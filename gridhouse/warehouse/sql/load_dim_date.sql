SELECT date_key, DATE '1949-12-31' + date_key::INT AS full_date, day(full_date)::INT AS day,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year,
       (year(full_date) // 10 * 10)::INT AS decade, isodow(full_date) > 5 AS is_weekend,
       (SELECT count(*) FROM load_dim_race r WHERE r.date_key = days.date_key) AS races
FROM range(1, 27395) AS days (date_key)
