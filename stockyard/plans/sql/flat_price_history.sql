SELECT product_ref, unnest(price_history, recursive := true) FROM products
