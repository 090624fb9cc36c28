-- Runs of days without data files in a stream's dated folders.
WITH data AS (
  SELECT DISTINCT s.stream, TRY_CAST(replace(substr(f.path, length(s.root) + 2, 10), '/', '-') AS DATE) AS day
  FROM data_streams s JOIN stream_files f ON starts_with(f.path, s.root || '/')
  WHERE f.length > 0
    AND regexp_matches(substr(f.path, length(s.root) + 1), '^/[0-9]{4}/[0-9]{2}/[0-9]{2}/')
    AND NOT regexp_matches(substr(f.path, length(s.root) + 12), '/[_.]')
), expected AS (
  SELECT stream, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM data), INTERVAL 1 DAY)) AS DATE) AS day
  FROM data WHERE day IS NOT NULL GROUP BY stream
), missing AS (
  SELECT stream, day, day - CAST(row_number() OVER (PARTITION BY stream ORDER BY day) AS INTEGER) AS run
  FROM expected ANTI JOIN data USING (stream, day)
)
SELECT stream, min(day) AS first_day, max(day) AS last_day, count(*) AS days
FROM missing GROUP BY stream, run
