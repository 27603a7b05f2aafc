WITH {{_usable_embeddings}},
coords AS (
  SELECT label, i, sum(features[i + 1]) AS s, count(*) AS n
  FROM (SELECT *, unnest(range(len(features))) AS i FROM emb) GROUP BY label, i
)
SELECT label, any_value(n)::BIGINT AS n_rows, list(s ORDER BY i) AS vector_sum,
  list(s / n ORDER BY i) AS mean_vector
FROM coords GROUP BY label
