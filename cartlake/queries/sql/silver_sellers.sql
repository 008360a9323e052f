SELECT * FROM newest_sellers
