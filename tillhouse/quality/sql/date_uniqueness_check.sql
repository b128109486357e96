SELECT count(*) AS "rows", count(DISTINCT full_date) AS distinct_dates FROM dim_date
