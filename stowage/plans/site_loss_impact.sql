-- Per site: its block copies on one day, and those that no other site has.
WITH copies AS (
  SELECT DISTINCT node_name AS site, block_name, block_bytes, dataset_name
  FROM replicas WHERE snapshot_date = DATE '2017-02-28'
)
SELECT site, count(*) AS blocks, CAST(sum(block_bytes) AS BIGINT) AS size,
       count(*) FILTER (WHERE sole) AS sole_blocks,
       CAST(coalesce(sum(block_bytes) FILTER (WHERE sole), 0) AS BIGINT) AS sole_size,
       count(DISTINCT dataset_name) FILTER (WHERE sole) AS datasets_hit
FROM (
  SELECT *, NOT EXISTS (SELECT 1 FROM copies o WHERE o.block_name = c.block_name AND o.site <> c.site) AS sole
  FROM copies c
)
GROUP BY site
