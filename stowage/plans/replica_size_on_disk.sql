-- Every replica row of 2017-02-28 with its bytes at a disk site, 0 elsewhere.
SELECT node_name AS site, dataset_name AS dataset, block_bytes AS size,
       CASE WHEN node_name IS NOT NULL
                 AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
                          OR ends_with(node_name, '_Export'))
            THEN block_bytes
            WHEN block_bytes IS NOT NULL THEN 0 END AS size_on_disk
FROM replicas
WHERE snapshot_date = DATE '2017-02-28'
