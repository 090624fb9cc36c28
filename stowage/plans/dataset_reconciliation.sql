-- Per dataset name on both sides: VALID GLOBAL catalog bytes, and replica
-- bytes of 2017-02-28 at all sites and at disk sites.
WITH valid_size AS (
  SELECT d.d_dataset AS dataset, CAST(sum(f.f_file_size) AS BIGINT) AS dbs_size
  FROM catalog_files f
  JOIN datasets d ON d.instance = f.instance AND d.d_dataset_id = f.f_dataset_id
  JOIN access_types a
    ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
  WHERE a.dataset_access_type = 'VALID' AND f.instance = 'GLOBAL'
  GROUP BY d.d_dataset
), replica_size AS (
  SELECT dataset_name AS dataset,
         CAST(sum(block_bytes) AS BIGINT) AS phedex_size,
         CAST(sum(CASE WHEN node_name IS NOT NULL
    AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
             OR ends_with(node_name, '_Export')) THEN block_bytes ELSE 0 END) AS BIGINT) AS size_on_disk
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28'
  GROUP BY dataset_name
), reconciled AS (
  SELECT dataset, dbs_size, phedex_size, size_on_disk
  FROM valid_size JOIN replica_size USING (dataset)
)
SELECT * FROM reconciled
