WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, cluster_id,
  CASE WHEN coalesce(shift > tol, false) THEN candidate ELSE center END AS center,
  coalesce(shift > tol, false) AS moved,
  bool_or(coalesce(shift > tol, false)) OVER (PARTITION BY run_id) AS any_moved
FROM moves
