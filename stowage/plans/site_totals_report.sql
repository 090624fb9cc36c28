-- Per site: number of 2017-02-28 disk-replica export rows and their bytes.
WITH export AS (
  SELECT node_name AS site, sum(block_bytes) AS size
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28'
    AND node_name IS NOT NULL
    AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
             OR ends_with(node_name, '_Export'))
  GROUP BY node_name, dataset_name, replica_time_create, br_user_group_id
)
SELECT site, count(*) AS number_of_sites, CAST(sum(size) AS BIGINT) AS sum_size
FROM export
GROUP BY site
