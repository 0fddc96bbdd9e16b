SELECT member.product, member.category, choice.channel, choice.month, item_revenue, rank
FROM (SELECT DISTINCT product, category FROM product_cells) AS member
JOIN (FROM selections WHERE province = 'All' AND month != 'All') AS choice ON true
LEFT JOIN product_cells AS cell
    ON (cell.product, cell.month, cell.channel, cell.province) = (member.product, choice.month, choice.channel, 'All')
    AND cell.category IS NOT DISTINCT FROM member.category
