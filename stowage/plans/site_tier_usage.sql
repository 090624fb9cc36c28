-- Per site tier (T1..T3) and data tier: 2017-02-28 export rows and bytes.
WITH export AS (
  SELECT node_name AS site, dataset_name AS dataset, sum(block_bytes) AS size
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28'
    AND node_name IS NOT NULL
    AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
             OR ends_with(node_name, '_Export'))
  GROUP BY node_name, dataset_name, replica_time_create, br_user_group_id
)
SELECT substr(site, 1, 2) AS site_tier, string_split(dataset, '/')[4] AS tier,
       count(*) AS tier_count, CAST(sum(size) AS BIGINT) AS sum_size
FROM export
WHERE substr(site, 1, 2) IN ('T1', 'T2', 'T3') AND string_split(dataset, '/')[4] IS NOT NULL
GROUP BY 1, 2
