-- Per snapshot day and campaign: replica bytes at all sites and at disk sites.
SELECT snapshot_date, string_split(dataset_name, '/')[3] AS campaign,
       CAST(sum(block_bytes) AS BIGINT) AS phedex_size,
       CAST(sum(CASE WHEN node_name IS NOT NULL
                          AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
                                   OR ends_with(node_name, '_Export'))
                     THEN block_bytes ELSE 0 END) AS BIGINT) AS size_on_disk
FROM replicas
WHERE snapshot_date IS NOT NULL AND string_split(dataset_name, '/')[3] IS NOT NULL
GROUP BY 1, 2
