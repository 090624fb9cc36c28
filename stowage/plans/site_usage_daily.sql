-- Per snapshot day and site: replica rows and bytes, and whether it is a disk site.
SELECT snapshot_date, node_name AS site,
       NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
            OR ends_with(node_name, '_Export')) AS is_disk,
       count(*) AS replica_rows, CAST(sum(block_bytes) AS BIGINT) AS size
FROM replicas
WHERE snapshot_date IS NOT NULL AND node_name IS NOT NULL
GROUP BY 1, 2
