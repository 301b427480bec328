SELECT * FROM $orders_by_header
