-- Every distinct dataset name of the catalog or the replicas, split at '/'.
WITH names AS (
  SELECT d_dataset AS dataset FROM datasets WHERE d_dataset IS NOT NULL
  UNION
  SELECT dataset_name FROM replicas WHERE dataset_name IS NOT NULL
)
SELECT dataset,
       string_split(dataset, '/')[2] AS primary_name,
       string_split(dataset, '/')[3] AS campaign,
       string_split(dataset, '/')[4] AS tier
FROM names
