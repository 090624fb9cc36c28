-- Per data tier: number of GLOBAL per-dataset export rows and their bytes.
WITH export AS (
  SELECT d.d_dataset AS dataset, CAST(sum(f.f_file_size) AS BIGINT) AS size
  FROM catalog_files f
  JOIN blocks b ON b.instance = f.instance AND b.b_block_id = f.f_block_id
  JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  WHERE f.instance = 'GLOBAL'
  GROUP BY d.d_dataset
)
SELECT string_split(dataset, '/')[4] AS tier, count(*) AS tier_count, CAST(sum(size) AS BIGINT) AS sum_size
FROM export
WHERE string_split(dataset, '/')[4] IS NOT NULL
GROUP BY 1
