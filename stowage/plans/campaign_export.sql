-- Profile of every campaign present in both catalogs on 2017-02-28.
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
)
SELECT * FROM profile
