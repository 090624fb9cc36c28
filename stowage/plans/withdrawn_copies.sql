-- Copies of blocks that every catalog instance listing them has withdrawn.
WITH entries AS (
  SELECT b.b_block_name AS block_name, coalesce(a.dataset_access_type IN ('INVALID', 'DELETED'), false) AS withdrawn
  FROM blocks b
  LEFT JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  LEFT JOIN access_types a ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
)
SELECT DISTINCT node_name AS site, block_name, dataset_name AS dataset, block_bytes AS size
FROM replicas
WHERE snapshot_date = DATE '2017-02-28'
  AND block_name IN (SELECT block_name FROM entries GROUP BY block_name HAVING bool_and(withdrawn))
