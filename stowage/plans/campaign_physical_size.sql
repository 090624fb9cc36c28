-- Replica bytes of 2017-02-28 per campaign, all sites.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
)
SELECT campaign, CAST(sum(block_bytes) AS BIGINT) AS phedex_size FROM site_rows GROUP BY campaign
