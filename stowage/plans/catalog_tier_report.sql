-- The five data tiers with the most GLOBAL export rows, bytes in TB rounded to
-- one decimal, halves away from zero.
WITH export AS (
  SELECT d.d_dataset AS dataset, CAST(sum(f.f_file_size) AS BIGINT) AS size
  FROM catalog_files f
  JOIN blocks b ON b.instance = f.instance AND b.b_block_id = f.f_block_id
  JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  WHERE f.instance = 'GLOBAL'
  GROUP BY d.d_dataset
), usage AS (
  SELECT string_split(dataset, '/')[4] AS tier, count(*) AS tier_count, sum(size) AS sum_size
  FROM export
  WHERE string_split(dataset, '/')[4] IS NOT NULL
  GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY tier_count DESC, tier) AS rank FROM usage
)
SELECT tier, tier_count,
       CAST((CAST(sum_size AS HUGEINT) + 50000000000) // 100000000000 AS DOUBLE) / 10 AS sum_tb,
       CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE rank <= 5
