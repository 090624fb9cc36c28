-- The first 20 ranked (campaign, tier) pairs with sizes as 'PB - PiB' text
-- and the replication ratio.
WITH valid_size AS (
  SELECT d.d_dataset AS dataset, CAST(sum(f.f_file_size) AS BIGINT) AS dbs_size
  FROM catalog_files f
  JOIN datasets d ON d.instance = f.instance AND d.d_dataset_id = f.f_dataset_id
  JOIN access_types a
    ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
  WHERE a.dataset_access_type = 'VALID' AND f.instance = 'GLOBAL'
  GROUP BY d.d_dataset
), replica_size AS (
  SELECT dataset_name AS dataset,
         CAST(sum(block_bytes) AS BIGINT) AS phedex_size,
         CAST(sum(CASE WHEN node_name IS NOT NULL
    AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
             OR ends_with(node_name, '_Export')) THEN block_bytes ELSE 0 END) AS BIGINT) AS size_on_disk
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28'
  GROUP BY dataset_name
), reconciled AS (
  SELECT dataset, dbs_size, phedex_size, size_on_disk
  FROM valid_size JOIN replica_size USING (dataset)
), tier_size AS (
  SELECT string_split(dataset, '/')[3] AS campaign, string_split(dataset, '/')[4] AS tier,
         CAST(sum(dbs_size) AS BIGINT) AS dbs_size,
         CAST(sum(phedex_size) AS BIGINT) AS phedex_size,
         CAST(sum(size_on_disk) AS BIGINT) AS size_on_disk
  FROM reconciled
  WHERE string_split(dataset, '/')[3] IS NOT NULL AND string_split(dataset, '/')[4] IS NOT NULL
  GROUP BY 1, 2
), tier_ranked AS (
  SELECT *, row_number() OVER (
           ORDER BY CAST(dbs_size AS HUGEINT) + phedex_size DESC NULLS LAST, campaign, tier) AS rank
  FROM tier_size
)
SELECT CAST(rank AS INTEGER) AS rank, campaign, tier,
       CASE WHEN dbs_size IS NULL THEN NULL ELSE
         CAST(((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(dbs_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(dbs_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS dbs_pb,
       CASE WHEN phedex_size IS NULL THEN NULL ELSE
         CAST(((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(phedex_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(phedex_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS phedex_pb,
       CASE WHEN size_on_disk IS NULL THEN NULL ELSE
         CAST(((CAST(size_on_disk AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(size_on_disk AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(size_on_disk AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(size_on_disk AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(size_on_disk AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(size_on_disk AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS disk_pb,
       CASE WHEN dbs_size IS NULL OR dbs_size = 0 OR phedex_size IS NULL THEN NULL
            ELSE CAST(((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) + CASE WHEN 2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) > dbs_size OR (2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) = dbs_size AND ((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) % 2 = 1)
                                 THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS ratio
FROM tier_ranked WHERE rank <= 20
