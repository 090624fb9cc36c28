-- Per snapshot day and disk site: bytes held, the capacity declared for that
-- day, and what is left of it.
WITH days AS (
  SELECT DISTINCT snapshot_date FROM replicas WHERE snapshot_date IS NOT NULL
), held AS (
  SELECT snapshot_date, node_name AS site, CAST(sum(block_bytes) AS BIGINT) AS size
  FROM (SELECT DISTINCT snapshot_date, node_name, block_name, block_bytes FROM replicas)
  WHERE NOT regexp_matches(node_name, '(_MSS|_Buffer|_Export)$')
  GROUP BY 1, 2
), declared AS (
  SELECT d.snapshot_date, c.site, max_by(c.disk_capacity, c.applies_from) AS capacity
  FROM days d JOIN site_capacities c ON c.applies_from <= d.snapshot_date
  WHERE NOT regexp_matches(c.site, '(_MSS|_Buffer|_Export)$')
  GROUP BY 1, 2
)
SELECT snapshot_date, site, coalesce(size, 0) AS size, capacity, capacity - coalesce(size, 0) AS headroom
FROM held FULL JOIN declared USING (snapshot_date, site)
