-- One search URL per configured category.
SELECT category, node_id, list_order, 'https://shop.example.com/s?i=apparel&rh=' || node_id AS search_url
FROM category_nodes
