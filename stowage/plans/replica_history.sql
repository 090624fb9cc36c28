-- Runs of successive snapshot days on which a block copy is listed unchanged.
WITH days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no
  FROM (SELECT DISTINCT snapshot_date FROM replicas WHERE snapshot_date IS NOT NULL)
), copies AS (
  SELECT DISTINCT node_name AS site, block_name, dataset_name AS dataset, block_bytes AS size,
         replica_time_create, br_user_group_id AS groupid, snapshot_date, day_no
  FROM replicas JOIN days USING (snapshot_date)
), runs AS (
  SELECT *, day_no - row_number() OVER (
    PARTITION BY site, block_name, dataset, size, replica_time_create, groupid ORDER BY day_no) AS run
  FROM copies
)
SELECT site, block_name, dataset, size, replica_time_create, groupid,
       min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
FROM runs GROUP BY site, block_name, dataset, size, replica_time_create, groupid, run
