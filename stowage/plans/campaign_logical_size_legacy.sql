-- Campaign logical size with files, datasets and access types matched on bare
-- ids whatever their instance: every matching combination adds the file bytes.
SELECT string_split(d.d_dataset, '/')[3] AS campaign, CAST(sum(f.f_file_size) AS BIGINT) AS dbs_size
FROM catalog_files f
JOIN datasets d ON d.d_dataset_id = f.f_dataset_id
JOIN access_types a ON a.dataset_access_type_id = d.d_dataset_access_type_id
WHERE a.dataset_access_type = 'VALID' AND string_split(d.d_dataset, '/')[3] IS NOT NULL
GROUP BY 1
