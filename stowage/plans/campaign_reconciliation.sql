-- VALID catalog bytes and 2017-02-28 replica bytes per campaign on both
-- sides, with their ratio rounded to two decimals, halves to even.
WITH logical AS (
  SELECT string_split(d.d_dataset, '/')[3] AS campaign, CAST(sum(f.f_file_size) AS BIGINT) AS dbs_size
  FROM catalog_files f
  JOIN datasets d ON d.instance = f.instance AND d.d_dataset_id = f.f_dataset_id
  JOIN access_types a
    ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
  WHERE a.dataset_access_type = 'VALID' AND string_split(d.d_dataset, '/')[3] IS NOT NULL
  GROUP BY 1
), site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
), physical AS (
  SELECT campaign, CAST(sum(block_bytes) AS BIGINT) AS phedex_size FROM site_rows GROUP BY campaign
)
SELECT campaign, dbs_size, phedex_size,
       CASE WHEN dbs_size IS NULL OR dbs_size = 0 OR phedex_size IS NULL THEN NULL
            ELSE CAST(((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) + CASE WHEN 2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) > dbs_size OR (2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) = dbs_size AND ((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) % 2 = 1)
                                 THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS ratio
FROM logical JOIN physical USING (campaign)
