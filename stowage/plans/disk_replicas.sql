-- Replica rows of 2017-02-28 at disk sites (not ending in _MSS, _Buffer or _Export).
SELECT *
FROM replicas
WHERE snapshot_date = DATE '2017-02-28'
  AND node_name IS NOT NULL
  AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
           OR ends_with(node_name, '_Export'))
