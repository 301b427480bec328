SELECT * FROM $all_orders WHERE layout = 2
