-- Per snapshot day after the first and campaign present that day or the
-- previous snapshot day: replica bytes on both days (0 where absent) and the
-- change.
WITH daily AS (
  SELECT snapshot_date, string_split(dataset_name, '/')[3] AS campaign, sum(block_bytes) AS size
  FROM replicas
  WHERE snapshot_date IS NOT NULL AND string_split(dataset_name, '/')[3] IS NOT NULL
  GROUP BY 1, 2
), days AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
  FROM (SELECT DISTINCT snapshot_date FROM daily)
), pairs AS (
  SELECT d.snapshot_date, c.campaign
  FROM days d JOIN daily c ON c.snapshot_date IN (d.snapshot_date, d.previous)
  WHERE d.previous IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.snapshot_date, p.campaign,
       CAST(coalesce(now.size, 0) AS BIGINT) AS phedex_size,
       CAST(coalesce(before.size, 0) AS BIGINT) AS previous_size,
       CAST(coalesce(now.size, 0) - coalesce(before.size, 0) AS BIGINT) AS change
FROM pairs p
JOIN days d ON d.snapshot_date = p.snapshot_date
LEFT JOIN daily now ON now.snapshot_date = p.snapshot_date AND now.campaign = p.campaign
LEFT JOIN daily before ON before.snapshot_date = d.previous AND before.campaign = p.campaign
