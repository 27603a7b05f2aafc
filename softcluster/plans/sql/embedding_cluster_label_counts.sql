WITH {{_usable_embeddings}},
centers AS (
  SELECT row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, features AS center
  FROM emb ORDER BY vec_id LIMIT 10
),
dist AS (
  SELECT e.vec_id, e.label, c.cluster_id,
    list_sum(list_transform(range(len(e.features)),
      lambda i: (e.features[i + 1] - c.center[i + 1]) * (e.features[i + 1] - c.center[i + 1]))) AS d
  FROM emb e, centers c
),
nearest AS (
  SELECT * FROM dist QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, cluster_id) = 1
)
SELECT cluster_id::INTEGER AS cluster_id, label, count(*)::BIGINT AS n_rows FROM nearest GROUP BY cluster_id, label
