-- File rows of the GLOBAL instance.
SELECT instance, f_file_id, f_logical_file_name, f_block_id, f_dataset_id, f_is_file_valid,
       f_event_count, f_file_size, f_creation_date
FROM catalog_files
WHERE instance = 'GLOBAL'
