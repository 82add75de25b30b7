SELECT * FROM payments_per_order
