SELECT typed['physical_zone_id']::BIGINT AS physical_zone_id,
       typed['product_ref']::BIGINT AS product_ref,
       typed['quantity']::INT AS counted, received_at
FROM judged
WHERE table_name = 'stock' AND fault IS NULL
QUALIFY row_number() OVER (PARTITION BY physical_zone_id, product_ref
    ORDER BY received_at DESC, row_id DESC) = 1
