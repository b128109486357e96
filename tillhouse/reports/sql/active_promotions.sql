-- As of the demo day.
SELECT * EXCLUDE (promo_key) FROM dim_promotion WHERE start_date <= '2024-01-15' AND end_date >= '2024-01-15'
