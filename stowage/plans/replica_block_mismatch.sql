-- Replica copies of 2017-02-28 (repeated rows once) whose reported files or
-- bytes differ from the catalog block of the same name, in every instance.
WITH copies AS (
  SELECT DISTINCT node_name AS site, block_name, block_files, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND node_name IS NOT NULL AND block_name IS NOT NULL
)
SELECT b.instance, c.site, c.block_name, c.block_files, b.b_file_count AS catalog_files,
       c.block_bytes, b.b_block_size AS catalog_bytes
FROM copies c JOIN blocks b ON b.b_block_name = c.block_name
WHERE c.block_files IS DISTINCT FROM b.b_file_count OR c.block_bytes IS DISTINCT FROM b.b_block_size
