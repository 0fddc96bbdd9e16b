SELECT product_id, sku, name, category, family, list_price FROM products
