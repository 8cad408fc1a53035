-- Listing capture outcomes per UTC day and category.
WITH c AS (
  SELECT DISTINCT snapshot_id, category, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
    CASE WHEN html IS NULL THEN 'missing'
         WHEN contains(lower(html), 'error/500_503.png') OR contains(lower(html), 'sorry! something went wrong') THEN 'error'
         WHEN contains(lower(html), 'we''re sorry') THEN 'suspect'
         ELSE 'ok' END AS status
  FROM listing_pages
)
SELECT day, category, count(*) AS captures,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'suspect') AS suspect,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'missing') AS missing
FROM c GROUP BY day, category
