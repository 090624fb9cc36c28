-- Valid catalog blocks without a replica, replicas that the catalog lacks, and
-- replicas under a dataset name that the catalog does not have for their block.
WITH copies AS (
  SELECT DISTINCT node_name, block_name, dataset_name, block_bytes
  FROM replicas WHERE snapshot_date = DATE '2017-02-28'
), named AS (
  SELECT b.b_block_name AS block_name, b.b_block_size, d.d_dataset AS catalog_dataset, a.dataset_access_type AS kind
  FROM blocks b
  LEFT JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  LEFT JOIN access_types a ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
), findings AS (
  SELECT 'missing' AS finding, catalog_dataset, NULL AS replica_dataset, block_name, b_block_size AS bytes
  FROM named WHERE kind = 'VALID' AND block_name NOT IN (SELECT block_name FROM copies)
  UNION ALL
  SELECT 'unknown', NULL, dataset_name, block_name, block_bytes
  FROM copies WHERE block_name NOT IN (SELECT block_name FROM named)
  UNION ALL
  SELECT 'renamed', n.catalog_dataset, c.dataset_name, c.block_name, c.block_bytes
  FROM copies c JOIN (SELECT DISTINCT block_name, catalog_dataset FROM named) n ON n.block_name = c.block_name
  WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.block_name = c.block_name
                    AND o.catalog_dataset IS NOT DISTINCT FROM c.dataset_name)
)
SELECT finding, catalog_dataset, replica_dataset, count(DISTINCT block_name) AS blocks, CAST(sum(bytes) AS BIGINT) AS size
FROM findings GROUP BY 1, 2, 3
