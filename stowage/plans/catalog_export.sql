-- Per dataset name of the GLOBAL instance: files (each joined block's recorded
-- count once), events and bytes of the files reached through blocks.
WITH joined AS (
  SELECT d.d_dataset AS dataset, b.b_block_id, b.b_file_count, f.f_event_count, f.f_file_size,
         row_number() OVER (PARTITION BY b.b_block_id) AS block_row
  FROM catalog_files f
  JOIN blocks b ON b.instance = f.instance AND b.b_block_id = f.f_block_id
  JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
  WHERE f.instance = 'GLOBAL'
)
SELECT dataset,
       CAST(sum(CASE WHEN block_row = 1 THEN b_file_count END) AS BIGINT) AS nfiles,
       CAST(sum(f_event_count) AS BIGINT) AS nevents,
       CAST(sum(f_file_size) AS BIGINT) AS size
FROM joined
GROUP BY dataset
