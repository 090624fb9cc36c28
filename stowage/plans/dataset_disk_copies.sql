-- Per GLOBAL dataset name with blocks: distinct catalog block names, disk
-- sites holding all of them on 2017-02-28, and disk sites holding some.
WITH catalog_blocks AS (
  SELECT DISTINCT d.d_dataset AS dataset, b.b_block_name AS block_name
  FROM blocks b
  JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  WHERE b.instance = 'GLOBAL' AND d.d_dataset IS NOT NULL AND b.b_block_name IS NOT NULL
), per_dataset AS (
  SELECT dataset, count(*) AS blocks FROM catalog_blocks GROUP BY dataset
), held AS (
  SELECT r.site, r.dataset, count(*) AS held
  FROM (SELECT DISTINCT node_name AS site, dataset_name AS dataset, block_name
        FROM replicas
        WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL
          AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
                   OR ends_with(node_name, '_Export'))) r
  JOIN catalog_blocks c ON c.dataset = r.dataset AND c.block_name = r.block_name
  GROUP BY r.site, r.dataset
)
SELECT p.dataset, p.blocks,
       CAST(count(h.site) FILTER (WHERE h.held = p.blocks) AS BIGINT) AS complete_disk_copies,
       CAST(count(h.site) FILTER (WHERE h.held < p.blocks) AS BIGINT) AS partial_disk_sites
FROM per_dataset p LEFT JOIN held h ON h.dataset = p.dataset
GROUP BY p.dataset, p.blocks
