WITH {{_parsed_lines}}, {{_text_run_scores}}
SELECT run_id, cluster_id, candidate, shift, coalesce(shift > tol, false) AS moved FROM moves
