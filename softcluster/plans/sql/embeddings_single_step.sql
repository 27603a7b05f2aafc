-- One fuzzy c-means step (fuzzifier 2, smoothing 0.001) over the usable
-- embeddings from the five lowest vec_id: weight sums, candidates and shifts.
WITH {{_usable_embeddings}},
centers AS (
  SELECT row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, features AS center
  FROM emb ORDER BY vec_id LIMIT 5
),
dist AS (
  SELECT e.vec_id, e.features, c.cluster_id,
    sqrt(list_sum(list_transform(range(len(e.features)),
      lambda i: (e.features[i + 1] - c.center[i + 1]) * (e.features[i + 1] - c.center[i + 1])))) + 0.001 AS d
  FROM emb e, centers c
),
ratios AS (
  SELECT *, pow(min(d) OVER (PARTITION BY vec_id) / d, 2.0) AS ratio FROM dist
),
weights AS (
  SELECT *, pow(ratio / sum(ratio) OVER (PARTITION BY vec_id), 2.0) AS w FROM ratios
),
coords AS (
  SELECT cluster_id, i, sum(w * features[i + 1]) AS s, sum(w) AS weight_sum
  FROM (SELECT *, unnest(range(len(features))) AS i FROM weights) GROUP BY cluster_id, i
),
candidates AS (
  SELECT cluster_id, any_value(weight_sum) AS weight_sum,
    CASE WHEN any_value(weight_sum) > 0 THEN list(s / weight_sum ORDER BY i) END AS candidate
  FROM coords GROUP BY cluster_id
)
SELECT c.cluster_id::INTEGER AS cluster_id, c.weight_sum, c.candidate,
  sqrt(list_sum(list_transform(range(len(k.center)),
    lambda i: (c.candidate[i + 1] - k.center[i + 1]) * (c.candidate[i + 1] - k.center[i + 1])))) AS shift
FROM candidates c JOIN centers k USING (cluster_id)
