-- Per dataset name: replica bytes of 2017-02-28 at all sites and at disk sites.
SELECT dataset_name AS dataset,
       CAST(sum(block_bytes) AS BIGINT) AS phedex_size,
       CAST(sum(CASE WHEN node_name IS NOT NULL
                          AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
                                   OR ends_with(node_name, '_Export'))
                     THEN block_bytes ELSE 0 END) AS BIGINT) AS size_on_disk
FROM replicas
WHERE snapshot_date = DATE '2017-02-28'
GROUP BY dataset_name
