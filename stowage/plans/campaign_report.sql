-- The ten campaigns with the most physical and the most logical bytes, with
-- sizes as 'PB - PiB' text, the ratio and the two largest sites.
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
), pairs AS (
  SELECT campaign, site, CAST(sum(block_bytes) AS BIGINT) AS size
  FROM site_rows WHERE site IS NOT NULL GROUP BY campaign, site
), ranked_pairs AS (
  SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY size DESC, site) AS site_rank
  FROM pairs
), top_sites AS (
  SELECT campaign,
         count(*) FILTER (WHERE size <> 0) AS sites,
         max(size) FILTER (WHERE site_rank = 1) AS mss,
         max(site) FILTER (WHERE site_rank = 1) AS mss_name,
         max(size) FILTER (WHERE site_rank = 2) AS second_mss,
         max(site) FILTER (WHERE site_rank = 2) AS second_mss_name
  FROM ranked_pairs GROUP BY campaign
), profile AS (
  SELECT l.campaign, l.dbs_size, p.phedex_size, t.sites, t.mss, t.mss_name,
         t.second_mss, t.second_mss_name
  FROM logical l JOIN physical p USING (campaign) JOIN top_sites t USING (campaign)
), boards AS (
  SELECT 'physical' AS ranking, *,
         row_number() OVER (ORDER BY phedex_size DESC NULLS LAST, campaign) AS rank
  FROM profile
  UNION ALL
  SELECT 'logical' AS ranking, *,
         row_number() OVER (ORDER BY dbs_size DESC NULLS LAST, campaign) AS rank
  FROM profile
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, campaign,
       CASE WHEN phedex_size IS NULL THEN NULL ELSE
         CAST(((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(phedex_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(phedex_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(phedex_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS phedex_pb,
       CASE WHEN dbs_size IS NULL THEN NULL ELSE
         CAST(((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(dbs_size AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(dbs_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(dbs_size AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS dbs_pb,
       CASE WHEN dbs_size IS NULL OR dbs_size = 0 OR phedex_size IS NULL THEN NULL
            ELSE CAST(((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) + CASE WHEN 2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) > dbs_size OR (2 * ((CAST(phedex_size AS HUGEINT) * 100) % dbs_size) = dbs_size AND ((CAST(phedex_size AS HUGEINT) * 100) // dbs_size) % 2 = 1)
                                 THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS ratio,
       mss_name, second_mss_name,
       CASE WHEN mss IS NULL THEN NULL ELSE
         CAST(((CAST(mss AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(mss AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(mss AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(mss AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(mss AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(mss AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS mss_pb,
       CASE WHEN second_mss IS NULL THEN NULL ELSE
         CAST(((CAST(second_mss AS HUGEINT) + 5000000000000) // 10000000000000) // 100 AS VARCHAR) || '.' ||
         CASE WHEN ((CAST(second_mss AS HUGEINT) + 5000000000000) // 10000000000000) % 10 = 0 THEN CAST((((CAST(second_mss AS HUGEINT) + 5000000000000) // 10000000000000) % 100) // 10 AS VARCHAR)
              ELSE lpad(CAST(((CAST(second_mss AS HUGEINT) + 5000000000000) // 10000000000000) % 100 AS VARCHAR), 2, '0') END
         || ' - ' || CAST(((CAST(second_mss AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) // 10 AS VARCHAR) || '.' || CAST(((CAST(second_mss AS HUGEINT) * 10 + 562949953421312) // 1125899906842624) % 10 AS VARCHAR) END AS second_mss_pb,
       sites
FROM boards WHERE rank <= 10
