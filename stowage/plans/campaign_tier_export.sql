-- The 100 (campaign, tier) pairs with the most logical plus physical bytes.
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
), tier_size AS (
  SELECT string_split(dataset, '/')[3] AS campaign, string_split(dataset, '/')[4] AS tier,
         CAST(sum(dbs_size) AS BIGINT) AS dbs_size,
         CAST(sum(phedex_size) AS BIGINT) AS phedex_size,
         CAST(sum(size_on_disk) AS BIGINT) AS size_on_disk
  FROM reconciled
  WHERE string_split(dataset, '/')[3] IS NOT NULL AND string_split(dataset, '/')[4] IS NOT NULL
  GROUP BY 1, 2
), tier_ranked AS (
  SELECT *, row_number() OVER (
           ORDER BY CAST(dbs_size AS HUGEINT) + phedex_size DESC NULLS LAST, campaign, tier) AS rank
  FROM tier_size
)
SELECT campaign, tier, dbs_size, phedex_size, size_on_disk, CAST(rank AS INTEGER) AS rank
FROM tier_ranked WHERE rank <= 100
