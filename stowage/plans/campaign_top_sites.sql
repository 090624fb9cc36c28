-- Per campaign on 2017-02-28: number of sites with data and the two largest
-- sites by bytes, ties to the smaller site name.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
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
)
SELECT campaign, sites, mss, mss_name, second_mss, second_mss_name FROM top_sites
