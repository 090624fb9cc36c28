-- The ten sites with the most distinct campaigns on 2017-02-28.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
), counts AS (
  SELECT site, count(DISTINCT campaign) AS campaign_count
  FROM site_rows WHERE site IS NOT NULL GROUP BY site
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY campaign_count DESC, site) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, site, campaign_count FROM ranked WHERE rank <= 10
