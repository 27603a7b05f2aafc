WITH {{_parsed_lines}},
coords AS (
  SELECT dataset_id, point_id, unnest(range(len(features))) AS i, features FROM points
)
SELECT dataset_id, any_value(n)::BIGINT AS n_points, list(mean ORDER BY i) AS centroid
FROM (
  SELECT dataset_id, i, avg(features[i + 1]) AS mean, count(*) AS n FROM coords GROUP BY dataset_id, i
) GROUP BY dataset_id
