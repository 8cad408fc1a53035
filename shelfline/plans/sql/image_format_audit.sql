-- Real format of the stored image bytes.
SELECT format, count(*) AS rows, count(DISTINCT id) AS ids, sum(octet_length(content)) AS bytes
FROM (
  SELECT id, content,
    CASE WHEN octet_length(content) = 0 THEN 'empty'
         WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
         WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
         ELSE 'other' END AS format
  FROM image_blobs
)
GROUP BY format
