SELECT store_name, city, region FROM dim_store WHERE region IN ('Alberta', 'Ontario')
