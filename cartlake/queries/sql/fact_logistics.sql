SELECT * FROM order_deliveries
