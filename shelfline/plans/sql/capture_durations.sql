-- Span of listing capture times per run and category, and per run.
WITH c AS (SELECT DISTINCT snapshot_id, run_id, category, fetched_at FROM listing_pages)
SELECT run_id, category, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       CAST(floor((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000) AS BIGINT) AS seconds
FROM c GROUP BY run_id, category
UNION ALL
SELECT run_id, NULL, min(fetched_at), max(fetched_at),
       CAST(floor((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000) AS BIGINT)
FROM c GROUP BY run_id
