SELECT product_ref, name, current_sell_price
FROM products
ORDER BY lower(rtrim(name, ' ')), current_sell_price DESC, product_ref
