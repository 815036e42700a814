WITH winner AS (
-- include plans/best_selling_product
)
SELECT stock.* FROM stock JOIN winner USING (product_ref)
