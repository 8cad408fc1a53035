-- One row per capture of both tables with its html length in code points.
SELECT DISTINCT 'listing' AS kind, snapshot_id, run_id, category, page_no, CAST(NULL AS VARCHAR) AS url,
       fetched_at, landed_at, length(html) AS html_chars
FROM listing_pages
UNION ALL
SELECT DISTINCT 'product', snapshot_id, NULL, NULL, NULL, url, fetched_at, landed_at, length(html)
FROM product_pages
