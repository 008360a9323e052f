SELECT * FROM newest_customers
