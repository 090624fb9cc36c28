-- Replica rows from the first to the last snapshot day of the table.
SELECT *
FROM replicas
WHERE snapshot_date BETWEEN (SELECT min(snapshot_date) FROM replicas)
                        AND (SELECT max(snapshot_date) FROM replicas)
