SELECT * FROM sales_orders WHERE registration_date BETWEEN DATE '2018-03-01' AND DATE '2018-10-15'
