-- Per snapshot day after the first and site: distinct block copies present,
-- copies absent on the previous snapshot day (appeared) and copies present on
-- the previous snapshot day but absent now (disappeared), brute force over
-- pairs of consecutive days.
WITH copies AS (
  SELECT snapshot_date, node_name AS site, block_name, max(block_bytes) AS bytes
  FROM replicas
  WHERE snapshot_date IS NOT NULL AND node_name IS NOT NULL AND block_name IS NOT NULL
  GROUP BY 1, 2, 3
), days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
  FROM (SELECT DISTINCT snapshot_date FROM copies)
), pairs AS (
  SELECT snapshot_date, previous FROM days WHERE previous IS NOT NULL
), now_rows AS (
  SELECT p.snapshot_date, c.site, c.block_name, c.bytes,
         NOT EXISTS (SELECT 1 FROM copies o WHERE o.snapshot_date = p.previous
                     AND o.site = c.site AND o.block_name = c.block_name) AS is_new
  FROM pairs p JOIN copies c ON c.snapshot_date = p.snapshot_date
), gone AS (
  SELECT p.snapshot_date, c.site, count(*) AS disappeared, sum(c.bytes) AS disappeared_bytes
  FROM pairs p JOIN copies c ON c.snapshot_date = p.previous
  WHERE NOT EXISTS (SELECT 1 FROM copies n WHERE n.snapshot_date = p.snapshot_date
                    AND n.site = c.site AND n.block_name = c.block_name)
  GROUP BY 1, 2
), came AS (
  SELECT snapshot_date, site, count(*) AS copies, count(*) FILTER (WHERE is_new) AS appeared,
         coalesce(sum(bytes) FILTER (WHERE is_new), 0) AS appeared_bytes
  FROM now_rows GROUP BY 1, 2
)
SELECT coalesce(came.snapshot_date, gone.snapshot_date) AS snapshot_date,
       coalesce(came.site, gone.site) AS site,
       CAST(coalesce(came.copies, 0) AS BIGINT) AS copies,
       CAST(coalesce(came.appeared, 0) AS BIGINT) AS appeared,
       CAST(coalesce(came.appeared_bytes, 0) AS BIGINT) AS appeared_bytes,
       CAST(coalesce(gone.disappeared, 0) AS BIGINT) AS disappeared,
       CAST(coalesce(gone.disappeared_bytes, 0) AS BIGINT) AS disappeared_bytes
FROM came FULL OUTER JOIN gone
  ON came.snapshot_date = gone.snapshot_date AND came.site = gone.site
