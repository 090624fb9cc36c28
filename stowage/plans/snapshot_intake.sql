-- One row per copy, with what keeps the reports from placing or trusting it.
SELECT DISTINCT *,
  CASE WHEN dataset_name IS NULL OR len(string_split(dataset_name, '/')) < 4 THEN 'name'
       WHEN replica_time_create >= epoch(snapshot_date + 1) THEN 'time' END AS fault
FROM replicas
