WITH ds AS (SELECT dataset_id, sep FROM datasets),
split AS (
  SELECT l.line_id, l.dataset_id, l.value,
    CASE WHEN l.value = '' THEN [''] ELSE regexp_split_to_array(l.value, ds.sep) END AS parts
  FROM point_lines l JOIN ds USING (dataset_id)
),
fields AS (
  SELECT *,
    CASE WHEN value = '' THEN [''] ELSE parts[1 : CASE
                WHEN list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) IS NULL THEN 0
                ELSE len(parts) - list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) + 1
              END] END AS tokens
  FROM split
),
valued AS (
  SELECT *, list_transform(tokens, lambda t:
      CASE
        WHEN t = '' OR regexp_full_match(t, '[a-zA-Z]+\.?') THEN 0.0::DOUBLE
        WHEN regexp_full_match(
               regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)[fFdD]?))')
          THEN TRY_CAST(regexp_replace(regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)
        ELSE NULL
      END) AS vals
  FROM fields
)
SELECT line_id, dataset_id, len(tokens)::INTEGER AS n_fields,
  CASE WHEN coalesce(list_bool_and(list_transform(vals, lambda v: v IS NOT NULL)), true) THEN vals END AS features
FROM valued
