WITH RECURSIVE reached(category_id, above) AS (
    SELECT category_id, category_id FROM product_category
    UNION
    SELECT reached.category_id, parent.category_id
    FROM reached JOIN product_category AS child ON child.category_id = above
    JOIN product_category AS parent ON parent.category_id = child.parent_id
)
SELECT c.category_id, c.name, (SELECT count(*) - 1 FROM reached WHERE category_id = c.category_id)::INT AS depth,
       (SELECT above FROM reached JOIN product_category AS top ON top.category_id = above
        WHERE reached.category_id = c.category_id AND top.parent_id IS NULL) AS root_id,
       ifnull(units, 0)::BIGINT AS units, ifnull(item_revenue, 0)::DECIMAL(22, 2) AS item_revenue
FROM product_category AS c LEFT JOIN (
    SELECT above, sum(quantity) AS units, sum(line_total) AS item_revenue
    FROM sold_items JOIN reached USING (category_id) GROUP BY above
) AS sold ON sold.above = c.category_id
