SELECT * FROM dim_date ORDER BY full_date, date_key LIMIT 25
