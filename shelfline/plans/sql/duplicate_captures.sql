-- Rows, distinct captures, repeated rows and recaptured keys of both capture tables.
SELECT 'listing' AS kind, count(*) AS rows, count(DISTINCT snapshot_id) AS captures,
       count(*) - count(DISTINCT snapshot_id) AS repeated_rows,
       (SELECT count(*) FROM (SELECT run_id, category, page_no FROM listing_pages
                              GROUP BY run_id, category, page_no HAVING count(DISTINCT snapshot_id) >= 2)) AS recaptured_keys
FROM listing_pages
UNION ALL
SELECT 'product', count(*), count(DISTINCT snapshot_id), count(*) - count(DISTINCT snapshot_id),
       (SELECT count(*) FROM (SELECT url FROM product_pages GROUP BY url HAVING count(DISTINCT snapshot_id) >= 2))
FROM product_pages
