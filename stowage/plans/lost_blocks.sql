WITH listed AS (
    SELECT DISTINCT snapshot_date, node_name, block_name, dataset_name, block_bytes
    FROM replicas
    WHERE snapshot_date <= DATE '2017-02-28'
),
last_seen AS (
    SELECT block_name, max(snapshot_date) AS last_day
    FROM listed
    GROUP BY block_name
),
valid_blocks AS (
    SELECT DISTINCT b.b_block_name AS block_name
    FROM blocks b
    JOIN datasets d ON d.instance = b.instance AND d.d_dataset_id = b.b_dataset_id
    JOIN access_types a ON a.instance = d.instance AND a.dataset_access_type_id = d.d_dataset_access_type_id
    WHERE a.dataset_access_type = 'VALID'
)
SELECT l.block_name, l.node_name AS site, s.last_day, l.dataset_name AS dataset, l.block_bytes AS size
FROM last_seen s
JOIN valid_blocks v ON v.block_name = s.block_name
JOIN listed l ON l.block_name = s.block_name AND l.snapshot_date = s.last_day
WHERE s.last_day < DATE '2017-02-28'
