-- Each site's share of its campaign's replica bytes on 2017-02-28.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
), pairs AS (
  SELECT campaign, site, CAST(sum(block_bytes) AS BIGINT) AS size
  FROM site_rows WHERE site IS NOT NULL GROUP BY campaign, site
), totals AS (
  SELECT *, CAST(sum(size) OVER (PARTITION BY campaign) AS BIGINT) AS total FROM pairs
)
SELECT campaign, site, size, total,
       CASE WHEN total = 0 THEN NULL ELSE size / total END AS share
FROM totals
