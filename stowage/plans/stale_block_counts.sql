-- Catalog blocks whose recorded file count or size differs from their
-- distinct file rows (blocks without files count 0 files and 0 bytes).
WITH files AS (
  SELECT DISTINCT ON (instance, f_block_id, f_file_id) instance, f_block_id, f_file_id, f_file_size
  FROM catalog_files
), per_block AS (
  SELECT instance, f_block_id AS block_id, count(*) AS files, sum(f_file_size) AS file_bytes
  FROM files GROUP BY 1, 2
), joined AS (
  SELECT b.instance, b.b_block_id AS block_id, b.b_block_name AS block_name,
         b.b_file_count AS recorded_files, CAST(coalesce(p.files, 0) AS BIGINT) AS files,
         b.b_block_size AS recorded_bytes, CAST(coalesce(p.file_bytes, 0) AS BIGINT) AS file_bytes
  FROM blocks b LEFT JOIN per_block p ON p.instance = b.instance AND p.block_id = b.b_block_id
)
SELECT * FROM joined
WHERE recorded_files IS DISTINCT FROM files OR recorded_bytes IS DISTINCT FROM file_bytes
