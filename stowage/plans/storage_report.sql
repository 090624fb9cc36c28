-- Bytes under each storage location (path equal to the root or below
-- root + '/'), largest first, in readable 1024-based units (one decimal,
-- halves to even), with a Total row last.
WITH sizes AS (
  SELECT s.stream, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS size, false AS is_total
  FROM data_streams s
  LEFT JOIN stream_files f ON f.path = s.root OR starts_with(f.path, s.root || '/')
  GROUP BY s.stream
), rows AS (
  SELECT * FROM sizes
  UNION ALL
  SELECT 'Total', CAST(sum(size) AS BIGINT), true FROM sizes
), steps AS (
  SELECT *, CASE WHEN size >= 1152921504606846976 THEN 6 WHEN size >= 1125899906842624 THEN 5
                 WHEN size >= 1099511627776 THEN 4 WHEN size >= 1073741824 THEN 3
                 WHEN size >= 1048576 THEN 2 WHEN size >= 1024 THEN 1 ELSE 0 END AS k
  FROM rows
), parts AS (
  SELECT *, (CAST(size AS HUGEINT) * 10) // (CAST(1 AS HUGEINT) << (10 * k)) AS q,
            (CAST(size AS HUGEINT) * 10) % (CAST(1 AS HUGEINT) << (10 * k)) AS r,
            CAST(1 AS HUGEINT) << (10 * k) AS d
  FROM steps
), tenths AS (
  SELECT *, q + CASE WHEN 2 * r > d OR (2 * r = d AND q % 2 = 1) THEN 1 ELSE 0 END AS t FROM parts
)
SELECT CAST(row_number() OVER (ORDER BY is_total, size DESC, stream) AS INTEGER) AS position,
       stream, size,
       CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) || ' '
         || ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB', 'ZB', 'YiB'][k + 1] AS readable,
       is_total
FROM tenths
