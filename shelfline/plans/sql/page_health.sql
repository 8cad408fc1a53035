-- Health of every capture from markers in its lower-cased source.
SELECT DISTINCT kind, snapshot_id, status FROM (
  SELECT 'listing' AS kind, snapshot_id,
    CASE WHEN html IS NULL THEN 'missing'
         WHEN contains(lower(html), 'error/500_503.png') OR contains(lower(html), 'sorry! something went wrong') THEN 'error'
         WHEN contains(lower(html), 'we''re sorry') THEN 'suspect'
         ELSE 'ok' END AS status
  FROM listing_pages
  UNION ALL
  SELECT 'product' AS kind, snapshot_id,
    CASE WHEN html IS NULL THEN 'missing'
         WHEN contains(lower(html), 'error/500_503.png') OR contains(lower(html), 'sorry! something went wrong') THEN 'error'
         WHEN contains(lower(html), 'we''re sorry') THEN 'suspect'
         ELSE 'ok' END AS status
  FROM product_pages
)
