-- Per dataset name of the GLOBAL instance, with a block's recorded file count
-- added once per joined file row.
SELECT d.d_dataset AS dataset,
       CAST(sum(b.b_file_count) AS BIGINT) AS nfiles,
       CAST(sum(f.f_event_count) AS BIGINT) AS nevents,
       CAST(sum(f.f_file_size) AS BIGINT) AS size
FROM catalog_files f
JOIN blocks b ON b.instance = f.instance AND b.b_block_id = f.f_block_id
JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
WHERE f.instance = 'GLOBAL'
GROUP BY d.d_dataset
