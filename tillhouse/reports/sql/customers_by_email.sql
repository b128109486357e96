SELECT first_name, last_name, email FROM dim_customer WHERE contains(email, 'gmail.com')
