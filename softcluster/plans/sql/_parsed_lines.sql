-- Counted point lines, split and parsed: headers skipped, reloads counted once
-- as the smallest line_id, tokens read by the Java number rules.
ds AS (
  SELECT dataset_id, sep, has_header, declared_dim FROM datasets
),
counted AS (
  SELECT l.line_id, l.dataset_id, l.file_path, l.line_no, l.value, l.loaded_at, ds.sep, ds.declared_dim
  FROM point_lines l JOIN ds USING (dataset_id)
  WHERE NOT (ds.has_header AND l.line_no = 1)
  QUALIFY row_number() OVER (PARTITION BY l.file_path, l.line_no ORDER BY l.line_id) = 1
),
split AS (
  SELECT *, CASE WHEN value = '' THEN [''] ELSE regexp_split_to_array(value, sep) END AS parts
  FROM counted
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
),
parsed AS (
  SELECT *,
    len(tokens)::INTEGER AS n_fields,
    list_bool_and(list_transform(vals, lambda v: v IS NOT NULL)) AS valid_raw,
    list_bool_or(list_transform(vals, lambda v: isinf(v) OR isnan(v))) AS nonfinite_raw,
    list_bool_or(list_transform(vals, lambda v: isinf(v))) AS infinite_raw
  FROM valued
),
classified AS (
  SELECT *,
    coalesce(valid_raw, true) AS valid,
    coalesce(valid_raw, true) AND coalesce(infinite_raw, false) AS infinite,
    CASE
      WHEN NOT coalesce(valid_raw, true) THEN 'bad_token'
      WHEN coalesce(nonfinite_raw, false) THEN 'non_finite'
      WHEN len(tokens) <> declared_dim THEN 'wrong_width'
    END AS reason
  FROM parsed
),
points AS (
  SELECT line_id AS point_id, dataset_id, vals AS features FROM classified WHERE reason IS NULL
)
