-- Distinct campaigns with replicas at each site on 2017-02-28.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
)
SELECT site, count(DISTINCT campaign) AS campaign_count
FROM site_rows WHERE site IS NOT NULL GROUP BY site
