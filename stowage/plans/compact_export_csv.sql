-- The disk-replica export of 2017-02-28: disk rows grouped by site, dataset,
-- raw creation time and group, with the creation time shown as a UTC day.
SELECT strftime(snapshot_date, '%Y%m%d') AS date,
       node_name AS site,
       dataset_name AS dataset,
       CAST(sum(block_bytes) AS BIGINT) AS size,
       strftime(DATE '1970-01-01' + CAST(floor(replica_time_create / 86400) AS INTEGER), '%Y%m%d')
         AS replica_date,
       br_user_group_id AS groupid
FROM replicas
WHERE snapshot_date = DATE '2017-02-28'
  AND node_name IS NOT NULL
  AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
           OR ends_with(node_name, '_Export'))
GROUP BY snapshot_date, node_name, dataset_name, replica_time_create, br_user_group_id
