-- VALID file bytes per dataset name of the GLOBAL instance.
SELECT d.d_dataset AS dataset, CAST(sum(f.f_file_size) AS BIGINT) AS dbs_size
FROM catalog_files f
JOIN datasets d
  ON d.instance = f.instance AND d.d_dataset_id = f.f_dataset_id
JOIN access_types a
  ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
WHERE a.dataset_access_type = 'VALID' AND f.instance = 'GLOBAL'
GROUP BY d.d_dataset
