-- Catalog file rows whose dataset carries the access type VALID in its own
-- instance, over all four instances.
SELECT f.instance, f.f_file_id, d.d_dataset AS dataset, f.f_file_size AS size
FROM catalog_files f
JOIN datasets d
  ON d.instance = f.instance AND d.d_dataset_id = f.f_dataset_id
JOIN access_types a
  ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
WHERE a.dataset_access_type = 'VALID'
