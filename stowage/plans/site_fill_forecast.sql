-- Growth of every disk site with a capacity on 28 February 2017, and the first
-- of the next 365 days that its capacity can't meet.
WITH days AS (
  SELECT DISTINCT snapshot_date AS day, date_diff('day', DATE '2017-02-28', snapshot_date) AS x
  FROM replicas WHERE snapshot_date <= DATE '2017-02-28'
), held AS (
  SELECT snapshot_date AS day, node_name AS site, sum(block_bytes) AS bytes
  FROM (SELECT DISTINCT snapshot_date, node_name, block_name, block_bytes FROM replicas)
  GROUP BY ALL
), ahead AS (
  SELECT CAST(unnest(range(0, 366)) AS BIGINT) AS i
), capacities AS (
  SELECT site, i, max_by(disk_capacity, applies_from) AS capacity
  FROM ahead JOIN site_capacities ON applies_from <= DATE '2017-02-28' + CAST(i AS INTEGER)
  WHERE NOT regexp_matches(site, '(_MSS|_Buffer|_Export)$')
  GROUP BY ALL
), declared AS (
  SELECT site, capacity FROM capacities WHERE i = 0 AND capacity IS NOT NULL
), lines AS (
  SELECT site, capacity,
    CAST(sum(CASE WHEN x = 0 THEN coalesce(bytes, 0) ELSE 0 END) AS BIGINT) AS size,
    CAST(count(*) * sum(x * coalesce(bytes, 0)) - sum(x) * sum(coalesce(bytes, 0)) AS DOUBLE)
      / CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE) AS slope
  FROM declared CROSS JOIN days LEFT JOIN held USING (site, day)
  GROUP BY ALL
)
SELECT l.site, l.size, l.capacity, l.slope AS daily_growth,
  DATE '2017-02-28' + CAST(min(i) FILTER (l.size + l.slope * i > c.capacity) AS INTEGER) AS full_on
FROM lines l JOIN capacities c USING (site)
GROUP BY ALL
