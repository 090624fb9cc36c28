-- Top two sites per campaign on 2017-02-28 where every site of the day is a
-- candidate for every campaign, with 0 bytes where the campaign has no rows.
-- The full campaign x site grid is built here on purpose, as a brute-force check.
WITH site_rows AS (
  SELECT string_split(dataset_name, '/')[3] AS campaign, node_name AS site, block_bytes
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28' AND string_split(dataset_name, '/')[3] IS NOT NULL
), pairs AS (
  SELECT campaign, site, CAST(sum(block_bytes) AS BIGINT) AS size
  FROM site_rows WHERE site IS NOT NULL GROUP BY campaign, site
), grid AS (
  SELECT c.campaign, s.site, coalesce(p.size, 0) AS size
  FROM (SELECT DISTINCT campaign FROM pairs) c
  CROSS JOIN (SELECT DISTINCT site FROM pairs) s
  LEFT JOIN pairs p ON p.campaign = c.campaign AND p.site = s.site
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY size DESC, site) AS site_rank
  FROM grid
)
SELECT campaign,
       count(*) FILTER (WHERE size <> 0) AS sites,
       max(size) FILTER (WHERE site_rank = 1) AS mss,
       max(site) FILTER (WHERE site_rank = 1) AS mss_name,
       max(size) FILTER (WHERE site_rank = 2) AS second_mss,
       max(site) FILTER (WHERE site_rank = 2) AS second_mss_name
FROM ranked GROUP BY campaign
