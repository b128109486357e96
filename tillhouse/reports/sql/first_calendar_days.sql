SELECT date_key, full_date, month_name, year FROM dim_date ORDER BY full_date, date_key LIMIT 10
