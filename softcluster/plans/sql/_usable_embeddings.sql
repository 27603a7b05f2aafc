-- Embeddings as doubles that are not null or empty, hold only finite values
-- and have the width of the lowest vec_id with an embedding.
first_width AS (
  SELECT len(embedding) AS w FROM embeddings WHERE embedding IS NOT NULL ORDER BY vec_id LIMIT 1
),
emb AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS features FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)))
    AND len(embedding) = (SELECT w FROM first_width)
)
