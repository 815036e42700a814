SELECT * EXCLUDE (price_history) FROM products
