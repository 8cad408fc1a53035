-- Captures that landed more than an hour after they were fetched.
SELECT DISTINCT kind, snapshot_id, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT 'listing' AS kind, snapshot_id, fetched_at, landed_at FROM listing_pages
  UNION ALL
  SELECT 'product' AS kind, snapshot_id, fetched_at, landed_at FROM product_pages
)
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
