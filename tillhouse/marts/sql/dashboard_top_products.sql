SELECT month, channel, province, product, category, units, item_revenue, rank FROM product_cells WHERE rank <= 10
