-- Per site tier T1..T3, the five data tiers with the most 2017-02-28 export
-- rows, bytes in TB rounded to one decimal, halves away from zero.
WITH export AS (
  SELECT node_name AS site, dataset_name AS dataset, sum(block_bytes) AS size
  FROM replicas
  WHERE snapshot_date = DATE '2017-02-28'
    AND node_name IS NOT NULL
    AND NOT (ends_with(node_name, '_MSS') OR ends_with(node_name, '_Buffer')
             OR ends_with(node_name, '_Export'))
  GROUP BY node_name, dataset_name, replica_time_create, br_user_group_id
), usage AS (
  SELECT substr(site, 1, 2) AS site_tier, string_split(dataset, '/')[4] AS tier,
         count(*) AS tier_count, sum(size) AS sum_size
  FROM export
  WHERE substr(site, 1, 2) IN ('T1', 'T2', 'T3') AND string_split(dataset, '/')[4] IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_tier ORDER BY tier_count DESC, tier) AS rank
  FROM usage
)
SELECT site_tier, tier, tier_count,
       CAST((CAST(sum_size AS HUGEINT) + 50000000000) // 100000000000 AS DOUBLE) / 10 AS sum_tb,
       CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE rank <= 5
