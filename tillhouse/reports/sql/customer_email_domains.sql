SELECT first_name, last_name, signup_date, segment, regexp_extract(email, '@([^@]*)', 1) AS email_domain
FROM dim_customer
