SELECT first_name, last_name, email FROM dim_customer ANTI JOIN fact_sales USING (customer_key)
