WITH {{_parsed_lines}}
SELECT dataset_id,
  count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_points,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS n_bad,
  count(*) FILTER (WHERE n_fields = 0)::BIGINT AS n_empty,
  count(*) FILTER (WHERE infinite)::BIGINT AS n_nonfinite,
  min(n_fields)::INTEGER AS min_width,
  max(n_fields)::INTEGER AS max_width,
  any_value(declared_dim)::INTEGER AS declared_dim
FROM classified GROUP BY dataset_id
