WITH changes AS (
  SELECT DISTINCT ON (change_id) * FROM point_changes
),
tagged AS (
  SELECT *,
    op = 'delete' OR coalesce(op = 'upsert' AND features IS NOT NULL AND len(features) > 0
      AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v))), false) AS valid
  FROM changes
),
counts AS (
  SELECT point_id, count(*)::BIGINT AS n_changes FROM tagged GROUP BY point_id
),
last AS (
  SELECT * FROM tagged WHERE valid
  QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT l.point_id, l.dataset_id, l.features, l.changed_at, c.n_changes
FROM last l JOIN counts c USING (point_id)
WHERE l.op = 'upsert'
